"""Grouping words with their rare misspellings.

A rare word that differs by one letter from a much more frequent one is
probably a slip, and counts as a form of it. To find such pairs among millions
of words, every letter is hashed to one of a few symbols. Words one edit apart
are then at most one edit apart as symbols, too, and a reduced word has few
possible neighbours, so that all of them can be listed:

1. Every word looks up the whole one-edit neighbourhood of its reduced form. A
   bitmap of fixed size tells which neighbours may exist, so only those are
   shuffled. A full bitmap would let more pass, but lose nothing.
2. The neighbours are joined with the reduced vocabulary.
3. Pairs found are checked letter by letter.

Reduced words are polynomials of their symbols modulo 2^64. An edit changes few
terms, so a neighbour costs a few operations whatever the length of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import mix
from cartwheel.operators.lineage import checkpointed

SYMBOLS = 8
BITMAP_BITS = 1 << 26
_BLOCK_BITS = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
#: Letters whose neighbours are listed at once.
_AT_ONCE = 1 << 16


def document_words(docs: DataFrame) -> DataFrame:
    """A row per word of every document (doc_id, text): doc_id, word.

    A word is a run of Latin letters, accents included, with A-Z in lower case.
    """
    runs = F.expr(r"regexp_extract_all(text, '[A-Za-zÀ-ÿ]+', 0)")
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length and their letters' symbols, 1 to SYMBOLS: a row per word."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    symbols = mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        step = max(1, _AT_ONCE // max(size, 1))
        for k in range(0, len(rows), step):
            yield rows[k : k + step], symbols[starts[rows[k : k + step], None] + np.arange(size)]


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, _BASE, np.uint64)]))


def reduced_codes(words: pa.Array) -> np.ndarray:
    """The number of every word's reduced form."""
    codes = np.zeros(len(words), np.uint64)
    for rows, symbols in _by_length(words):
        codes[rows] = (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
    return codes


def one_edit_codes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all reduced words at most one edit from each word's own, in parts: row of the word, number. May repeat."""
    for rows, symbols in _by_length(words):
        powers = _powers(symbols.shape[1])
        terms = symbols * powers[:-1]
        before = np.concatenate([np.zeros((len(rows), 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
        whole = before[:, -1:]
        yield rows, whole[:, 0]
        after = whole - before
        part = lambda codes, rows=rows: (np.repeat(rows, codes.shape[1]), codes.ravel())
        yield part(before[:, :-1] + after[:, 1:] * _INVERSE)
        without, moved = whole - terms, before + after * np.uint64(_BASE)
        for symbol in range(1, SYMBOLS + 1):
            yield part(without + np.uint64(symbol) * powers[:-1])
            yield part(moved + np.uint64(symbol) * powers)


def _bits(codes: np.ndarray, size: int) -> np.ndarray:
    return (mix(codes) % np.uint64(size)).astype(np.int64)


def _bitmap(reduced: DataFrame, size: int) -> np.ndarray:
    """Bytes of `size` bits; those numbered in the column `bit` are set."""
    numbered = reduced.select(F.floor(F.col("bit") / _BLOCK_BITS).alias("block"), (F.col("bit") % _BLOCK_BITS).alias("place"))
    blocks = numbered.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))
    found = np.zeros((size // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for row in blocks.toLocalIterator():
        found[row.block] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _near_words(known: DataFrame, size: int) -> DataFrame:
    """All pairs of different words (word, n, other, other_n) one edit apart, in both orders."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = reduced_codes(batch.column("word"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64)), pa.array(_bits(codes, size))], names=["word", "n", "code", "bit"])

    reduced = checkpointed(known.mapInArrow(reduce, "word string, n long, code long, bit long"))
    bitmap = known.sparkSession.sparkContext.broadcast(_bitmap(reduced, size))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.uint64)]
            for rows, codes in one_edit_codes(batch.column("word")):
                bits = _bits(codes, size)
                exists = bitmap.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0
                found.append(np.stack([rows[exists].astype(np.uint64), codes[exists]]))
            rows, codes = np.unique(np.concatenate(found, axis=1), axis=1)
            asked = batch.take(pa.array(rows.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(codes.view(np.int64))], names=["word", "n", "code"])

    asked = reduced.select("word", "n").mapInArrow(neighbours, "word string, n long, code long")
    others = reduced.select("code", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return asked.join(others, "code").where(F.levenshtein("word", "other", 1) == 1).drop("code")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow the column `form` from word to word: word, root. Each step doubles the distance covered."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def group_spellings(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Tie words to the much more frequent words that they are one edit away from.

    `words` has a row per occurrence in its column `word`. Words shorter than
    `least_length` letters or met less than `least_count` times are left out,
    null among them. An edit inserts, deletes or replaces one letter. Returns a
    row per word: word, n (occurrences), n_near (other words one edit away),
    form (the most frequent of these, the first in code-point order of equally
    frequent ones, if it is at least `ratio` times as frequent as the word),
    form_n, and root (where following the forms ends; the word itself without a
    form). An empty table gives an empty result. A bitmap of `bitmap_bits`, a
    multiple of 32,768, goes to every task; its size affects speed alone.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent as their variants")
    known = checkpointed(words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    near = _near_words(known, bitmap_bits).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    near = checkpointed(near.select("word", "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")))
    roots = _last_forms(near.where("form is not null"))
    return known.join(near, "word", "left").join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
