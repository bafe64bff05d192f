"""Splitting Arrow text columns into words, a whole record batch at a time.

A word is a maximal run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Other
Unicode spaces are part of words. Letters A-Z may be folded to lower case;
no other character is changed. Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20
#: Text that is worked on at once where features, hashes or tokens take ten times its memory or more.
SCORED_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: text i holds codes[offsets[i]:offsets[i + 1]], each an index into vocabulary."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per vocabulary entry, the same in every process."""
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about `budget` bytes of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + budget, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def array_slices(texts: pa.Array, budget: int = SCORED_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts as `text_slices` cuts record batches."""
    for batch in text_slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", budget):
        yield batch.column("text")


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split every text into words and number the distinct ones."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = parts.flatten()
    bounds = parts.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not filled.all():  # white space at either end of a text leaves an empty part
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        flat = flat.filter(pa.array(filled))
    coded = flat.dictionary_encode()
    return Words(bounds, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values ^= values >> np.uint64(29)
    values *= _MIX
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive word hashes, in order; one result per start position."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = mix(total + hashes[k : k + count] + np.uint64(k + 1)) if k else hashes[:count].copy()
    return total
