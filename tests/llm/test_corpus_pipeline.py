"""The corpus pipeline from documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int = 60) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 10**6, count))


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "en", "web", len(text or "")) for k, text in rows], COLUMNS)


def test_one_of_each_group_stays(spark):
    copy = words(1)
    rows = [(1, copy), (2, copy), (3, copy + " more"), (4, words(2)), (4, words(3)), (None, words(4)), (None, words(5)), (None, None), (5, "")]
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "").collect()]
    assert len([1 for _, text in kept if text and text.startswith(copy)]) == 1
    assert {row for row in kept if not (row[1] or "").startswith(copy)} == set(rows[3:]) and len(kept) == 7


@pytest.mark.parametrize("filled", [True, False])
def test_all_stages(spark, tmp_path, monkeypatch, filled):
    leaked = words(7, 40)
    rows = [(1, words(6)), (2, words(6)), (3, f"before {leaked} after"), (4, words(8))] if filled else []
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    assert len(packed) == (2 if filled else 0) and {r.doc_id for r in packed} <= {1, 2, 4}
