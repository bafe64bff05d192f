"""Packing tokenized documents into training sequences of balanced cost.

The cost of a piece of n tokens is `linear * n + quadratic * n * n`: the dense
layers grow with the tokens, attention within a document with their square.
Longest pieces are placed first, each into the cheapest sequence with room for
it, so sequences end up with similar cost and not only similar length. Pieces
that fit nowhere are cut to fill the gaps. What is left over is laid out in
sequences whose length is a power of two, which need no padding.

Documents are packed within the slice of the table that a task reads. Nothing
is shuffled, and a lost task packs the same rows again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.token_files import id_buffers
from cartwheel.llm.tokenizer import load_tokenizer
from cartwheel.llm.words import text_slices


class Pieces(NamedTuple):
    """Stretches of documents and their places, one array element per piece."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack_lengths(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> Pieces:
    """Place documents of the given lengths into sequences numbered from 0.

    Every token lies in exactly one piece. All sequences hold `capacity` tokens
    except the last few, whose lengths are distinct powers of two.
    """
    lengths = np.asarray(lengths, np.int64)
    whole, rest = np.divmod(lengths, capacity)
    full = int(whole.sum())
    document = np.repeat(np.arange(len(lengths)), whole)
    first = np.repeat(np.cumsum(whole) - whole, whole)
    placed = [np.stack([document, (np.arange(full) - first) * capacity, np.full(full, capacity), np.arange(full), np.zeros(full, np.int64)], axis=1)]

    count = int(rest.sum()) // capacity
    free, cost, rows, waiting = np.full(count, capacity), np.zeros(count), [], []
    for doc in np.argsort(-rest, kind="stable").tolist():
        size = int(rest[doc])
        if not size:
            break
        start = int(lengths[doc]) - size
        best = int(np.argmin(np.where(free >= size, cost, np.inf))) if count else 0
        if count and free[best] >= size:
            rows.append((doc, start, size, full + best, capacity - int(free[best])))
            free[best] -= size
            cost[best] += linear * size + quadratic * size * size
        else:
            waiting.append((doc, start, size))

    gaps = [(full + k, capacity - int(free[k]), int(free[k])) for k in np.flatnonzero(free).tolist()]
    spare = sum(size for *_, size in waiting) - sum(gap for *_, gap in gaps)
    last = full + count
    for power in reversed(range(spare.bit_length())):
        if spare >> power & 1:
            gaps.append((last, 0, 1 << power))
            last += 1
    holes = iter(gaps)
    room = 0
    for doc, start, size in waiting:
        while size:
            if not room:
                sequence, offset, room = next(holes)
            part = min(size, room)
            rows.append((doc, start, part, sequence, offset))
            start, size, offset, room = start + part, size - part, offset + part, room - part
    placed.append(np.array(rows, np.int64).reshape(-1, 5))
    return Pieces(*np.concatenate(placed).T)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most `capacity` tokens.

    Returns a row per piece: doc_id, start (its document's tokens before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, and
    offset within the sequence. Each document ends with `end_id`; null text is
    an empty document of that one token. Rows with equal or null doc_id are
    separate documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, next_sequence = load_tokenizer(tokenizer_path), TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "text"):
            offsets, ids = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lengths = np.diff(offsets)
            pieces = pack_lengths(lengths, capacity)
            order = np.lexsort((pieces.start, pieces.document))
            document, start, length, sequence, offset = (column[order] for column in pieces)
            # in document order the pieces cover the ids without gaps
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(document)),
                    pa.array(start),
                    pa.array(length),
                    id_buffers(ids, np.concatenate([[0], np.cumsum(length)])),
                    pa.array(lengths[document]),
                    pa.array(sequence + next_sequence),
                    pa.array(offset),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            next_sequence += int(sequence.max()) + 1

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
