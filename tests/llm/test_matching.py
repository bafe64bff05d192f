"""Similarity join, components, decontamination, URL rules and nearest neighbours against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from cartwheel.llm import ngram_join
from cartwheel.llm.components import connected_components
from cartwheel.llm.decontamination import covered_words, drop_contaminated, find_benchmark_items
from cartwheel.llm.nearest import nearest_neighbours
from cartwheel.llm.ngram_join import join_similar
from cartwheel.llm.url_rules import judge_urls


def near_copies(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Made-up documents: groups of copies with a few changed words, exact copies, short and empty ones."""
    rng = np.random.default_rng(seed)
    texts: list[str | None] = [None, "", " ", "one two", "One two", "one two three four five", "one two three four"]
    for _ in range(6):
        base = rng.integers(0, 500, rng.integers(20, 90)).astype(str).tolist()
        for _ in range(15):
            copy = list(base)
            for place in rng.integers(0, len(copy), rng.integers(0, 3)):
                copy[place] = str(rng.integers(500, 999))
            texts.append(" ".join(copy))
    return [(k, text) for k, text in enumerate(texts)] + [(None, "one two"), (4, "one two")]


def brute_components(docs, width=5):
    sets = []
    for _, text in docs:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((docs[k][0] for k in range(len(docs)) if group[k] == g and docs[k][0] is not None), default=None) for g in group}
    return sorted((str(docs[k][0]), len(sets[k]), str(least[group[k]])) for k in range(len(docs)))


@pytest.mark.parametrize("tile_rows", [512, 4])
def test_similarity_join(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(ngram_join, "TILE_WORDS", tile_rows * ngram_join.ROW_WORDS)
    docs = near_copies()
    rows = join_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == brute_components(docs)


def test_similarity_join_of_long_texts_and_repeated_rows(spark):
    # made-up texts of over 2,000 words: some share most words, others none; 300 equal rows have no id
    rng = np.random.default_rng(8)
    docs: list[tuple[int | None, str]] = [(None, " ".join(map(str, rng.integers(0, 9**6, 2100))))] * 300
    for _ in range(12):
        base = rng.integers(0, 9**6, rng.integers(2000, 2600)).astype(str).tolist()
        for changed in (0, 40, 50, 120):
            copy = list(base)
            for place in rng.integers(0, len(copy), changed):
                copy[place] = "x"
            docs.append((len(docs), " ".join(copy)))
    rows = join_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows)
    assert [row for row in found if row[0] != "None"] == brute_components(docs[300:])
    assert [row for row in found if row[0] == "None"] == [("None", 2096, "None")] * 300


@pytest.mark.parametrize("sizes", [(10, 10), (600, 700), (3000, 2700), (1500, 400)])
def test_bitmaps_bound_what_one_set_has_alone(sizes):
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 5000, size, np.uint64)) for size in sizes)
    signatures = ngram_join._Signatures([ngram_join._signature(x) for x in (a, b)])
    only_a, only_b = signatures.only_one_has(np.array([0]), np.array([1]))
    assert only_a[0] <= len(np.setdiff1d(a, b)) and only_b[0] <= len(np.setdiff1d(b, a))


def test_similarity_join_of_nothing(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    chain = [(k, k + 1) for k in range(30)] + [(100, 101), (102, 101), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(31)} | {100: 100, 101: 100, 102: 100}


def test_tiling_marks_the_longest_first():
    assert covered_words([(0, 0, 10), (10, 5, 8)], 3) == 13
    assert covered_words([(0, 0, 10), (50, 2, 6)], 3) == 10


def test_benchmark_items_are_found_in_pieces(spark):
    item = " ".join(f"w{k}" for k in range(30))
    half = item.split()
    docs = [(1, f"before {item.upper()}! after"), (2, " ".join([*half[15:], "x", *half[:15]])), (3, " ".join(half[:9])), (4, None), (5, ""), (6, "of the and to in")]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.covered_words) for r in find_benchmark_items(table, items).collect()}
    assert found == {(1, 7, 30), (2, 7, 30)}
    assert {r.doc_id for r in drop_contaminated(table, items).collect()} == {3, 4, 5, 6}
    assert find_benchmark_items(table, items.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "/fr/", "allow")]
    urls = ["http://x.net/", "http://NET/a", "http://x.net", "ftp://b.example.net/en/1?q=/", "http://a.example.net/en/xy", "http://a.example.net/en/y", "http://notnet/", "http://k.org/fr/#f", "no scheme", None, "http://x.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    allow = (None, "allow")
    assert got == dict(enumerate([("net/", "block"), ("net/", "block"), allow, ("example.net/en/", "allow"), ("a.example.net/en/x", "block"), ("example.net/en/", "allow"), allow, ("org/fr/", "allow"), allow, allow, ("net/", "block")]))


def test_nearest_neighbours_of_odd_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_neighbours(empty, empty).count() == 0
    # a short vector comes first; an id repeats
    rows = [(0, [1.0])] + [(k, [1.0, float(k)]) for k in range(1, 9)] + [(1, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = nearest_neighbours(table, table.where("vec_id < 2"), k=3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(1, 2), (1, 3), (1, 4)]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 24)).round(3)
    vectors[100:160] = vectors[100]  # a repeated vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 24), (602, [float("nan")] * 24), (603, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()}
    right = 0
    for query in range(0, 600, 20):
        score = (vectors * vectors[query]).sum(axis=1) / np.sqrt((vectors**2).sum(axis=1)) / np.sqrt((vectors[query] ** 2).sum())
        score[query] = -2
        right += sum(found[query, k + 1] == other for k, other in enumerate(np.lexsort((np.arange(600), -score.round(12)))[:5]))
    assert len(found) == 150 and right >= 0.98 * 150
