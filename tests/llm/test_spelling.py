"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from cartwheel.llm.spelling import document_words, group_spellings, one_edit_codes, reduced_codes


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(words, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_equals_all_pairs(spark, bits):
    # made-up words over few letters, so that many are one edit apart; some are long or accented
    rng = random.Random(1)
    words = [None, "", "short", "once_only"]
    for _ in range(150):
        word = "".join(rng.choices("abé", k=rng.choice([6, 7, 8, 9])))
        words += [word] * rng.choice([1, 2, 3, 30, 400])
    words += ["x" * 3000] * 30 + ["x" * 2999] * 2 + ["y" + "x" * 2999] * 3 + ["aaaaaaaaaaaa"] * 3000 + ["aaaaaaaaaaa"] * 200
    found = group_spellings(spark.createDataFrame([(w,) for w in words], "word string").repartition(3), bitmap_bits=bits)
    assert {tuple(r) for r in found.collect()} == brute_force(words)
    assert found.count() == len(brute_force(words))


def test_of_nothing(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_neighbourhood_holds_every_edit():
    word, codes = "zebrafish", set()
    for _, some in one_edit_codes(pa.array([word])):
        codes |= set(some.tolist())
    edits = [word] + [word[:k] + new + word[k + old :] for k in range(len(word) + 1) for new in "qwertyuiopé" for old in (0, 1)] + [word[:k] + word[k + 1 :] for k in range(len(word))]
    assert set(reduced_codes(pa.array(edits)).tolist()) <= codes


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Éa-BÀ c1d×"), (2, None), (None, "")], "doc_id long, text string")
    assert sorted(r.word for r in document_words(docs).collect()) == ["bÀ", "c", "d×", "Éa"]
