"""Finding documents that contain benchmark items, also in pieces or in another order.

Greedy string tiling: of all stretches of words that a document and an item
share, the longest is marked, then the longest among what is left unmarked,
and so on down to a shortest length. Marked stretches never overlap, so the
share of an item's words that they cover tells how much of the item the
document holds, however its passages are ordered.

Karp-Rabin fingerprints of the shortest length find the shared stretches:
fingerprints that match at successive positions of both texts form one match.
Benchmark items travel to the documents in blocks of bounded size. Documents
are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import array_slices, split_words, window_hashes

#: Benchmark text that is sent to the tasks at once. A larger benchmark takes another pass over the documents per block.
BLOCK_CHARS = 16 << 20
_PUNCTUATION = r"[!-/:-@\[-`{-~]+"
_FOUND = pa.struct([("item_id", pa.int64()), ("item_words", pa.int32()), ("covered_words", pa.int32())])


class Seeds(NamedTuple):
    """Fingerprints of benchmark items: seed i stands at places starts[i]:starts[i + 1], each an item and a position."""

    prints: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    position: np.ndarray
    item_ids: np.ndarray
    item_words: np.ndarray


def _fingerprints(texts: pa.Array, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint, text and position of every stretch of `shortest` words; and how many words each text has."""
    words = split_words(pc.replace_substring_regex(pc.fill_null(texts, ""), _PUNCTUATION, " "))
    hashes = words.hashes()[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    prints = window_hashes(hashes, shortest)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))[: len(prints)]
    position = np.arange(len(prints)) - words.offsets[text]
    inside = position + shortest <= np.diff(words.offsets)[text]
    return np.stack([prints[inside], text[inside].astype(np.uint64), position[inside].astype(np.uint64)]), np.diff(words.offsets)


def make_seeds(item_ids: list[int], texts: list[str | None], shortest: int) -> Seeds:
    (prints, item, position), counts = _fingerprints(pa.array(texts, pa.string()), shortest)
    order = np.argsort(prints, kind="stable")
    distinct, starts = np.unique(prints[order], return_index=True)
    return Seeds(distinct, np.append(starts, len(order)), item[order].astype(np.int64), position[order].astype(np.int64), np.array(item_ids, np.int64), counts)


def covered_words(matches: list[tuple[int, int, int]], shortest: int) -> int:
    """Words covered when the longest of `matches` (position in the text, position in the item, words) are marked first."""
    text_marks: set[int] = set()
    item_marks: set[int] = set()
    queue = [(-length, at, of) for at, of, length in matches]
    heapq.heapify(queue)
    while queue:
        length, at, of = heapq.heappop(queue)
        free = [at + k not in text_marks and of + k not in item_marks for k in range(-length)]
        if all(free):
            text_marks.update(range(at, at - length))
            item_marks.update(range(of, of - length))
            continue
        start = 0
        for k, unmarked in enumerate([*free, False]):  # what is unmarked may still match
            if not unmarked:
                if k - start >= shortest:
                    heapq.heappush(queue, (start - k, at + start, of + start))
                start = k + 1
    return len(item_marks)


def _find(texts: pa.Array, seeds: Seeds, shortest: int, coverage: float) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    (prints, text, position), _ = _fingerprints(texts, shortest)
    if not len(prints) or not len(seeds.prints):
        return found
    place = np.minimum(np.searchsorted(seeds.prints, prints), len(seeds.prints) - 1)
    hit = np.flatnonzero(seeds.prints[place] == prints)
    if not len(hit):
        return found
    counts = np.diff(seeds.starts)[place[hit]]
    ends = np.cumsum(counts)
    source = np.repeat(seeds.starts[place[hit]] - (ends - counts), counts) + np.arange(ends[-1])
    text, at = np.repeat(text[hit], counts).astype(np.int64), np.repeat(position[hit], counts).astype(np.int64)
    item, of = seeds.item[source], seeds.position[source]
    order = np.lexsort((at, at - of, item, text))
    text, item, at, of = text[order], item[order], at[order], of[order]
    same = (np.diff(text) == 0) & (np.diff(item) == 0)
    first = np.flatnonzero(np.concatenate([[True], ~(same & (np.diff(at) == 1) & (np.diff(of) == 1))]))
    length = np.diff(np.append(first, len(at))) + shortest - 1
    text, item, at, of = text[first], item[first], at[first], of[first]
    pairs = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(item) != 0)]))
    for start, end in zip(pairs.tolist(), np.append(pairs[1:], len(at)).tolist(), strict=True):
        words = int(seeds.item_words[item[start]])
        if length[start:end].sum() >= coverage * words:
            covered = covered_words(list(zip(at[start:end].tolist(), of[start:end].tolist(), length[start:end].tolist(), strict=True)), shortest)
            if covered >= coverage * words:
                found[text[start]].append({"item_id": int(seeds.item_ids[item[start]]), "item_words": words, "covered_words": covered})
    return found


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Benchmark items in blocks of about BLOCK_CHARS."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _matches(benchmark: DataFrame, shortest: int, coverage: float) -> Iterator[Column]:
    """For each block of the benchmark a column of the items that a document's text holds."""
    for ids, texts in _blocks(benchmark):
        yield _items_in_text(benchmark.sparkSession.sparkContext.broadcast(make_seeds(ids, texts, shortest)), shortest, coverage)


def _items_in_text(seeds: Broadcast, shortest: int, coverage: float) -> Column:
    @F.arrow_udf("array<struct<item_id: long, item_words: int, covered_words: int>>")
    def items(text: pa.Array) -> pa.Array:
        return pa.array([x for part in array_slices(text) for x in _find(part, seeds.value, shortest, coverage)], pa.list_(_FOUND))

    return items("text")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items (item_id, text) where the document covers at least `coverage` of the item's words.

    Returns doc_id, item_id, item_words and covered_words. Case and ASCII
    punctuation are ignored. Matches are at least `shortest` words long, so
    shorter items and null texts match nothing. Every row of a repeated doc_id
    is searched.
    """
    found = None
    for items in _matches(benchmark, shortest, coverage):
        pairs = docs.select("doc_id", F.explode(items).alias("found")).select("doc_id", "found.*")
        found = pairs if found is None else found.unionByName(pairs)
    return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, item_words int, covered_words int") if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in _matches(benchmark, shortest, coverage):
        docs = docs.where(F.size(items) == 0)
    return docs
