"""Whitening against the eigenvectors of a covariance matrix computed at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm.vectors import is_finite, usual_length
from cartwheel.llm.whitening import fit_whitening, whitened


def table(spark, rows, kind="double"):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else x for x in v]) for k, v in enumerate(rows)], f"vec_id long, embedding array<{kind}>")


@pytest.mark.parametrize("kind", ["double", "long"])
def test_components(spark, kind):
    rng = np.random.default_rng(0)
    data = rng.standard_normal((500, 6)) * [90, 50, 20, 9, 4, 1] @ np.linalg.qr(rng.standard_normal((6, 6)))[0] * 10 + 1e6
    data = np.floor(data)
    vectors = table(spark, data.astype(int if kind == "long" else float).tolist(), kind)
    model = fit_whitening(vectors.select("embedding"), 4)
    assert model.rows == 500 and (model.sums == data.sum(axis=0)).all() and model.identity_error < 1e-9
    exact = data - data.mean(axis=0)
    values, turned = np.linalg.eigh(exact.T @ exact / 500)
    values, turned = values[::-1], turned[:, ::-1]
    assert model.explained == pytest.approx(values[:4] / values.sum(), rel=1e-9)
    got = np.array([r[0] for r in vectors.select("vec_id", whitened(model, F.col("embedding")).alias("w")).orderBy("vec_id").select("w").collect()])
    want = exact @ turned[:, :4] / np.sqrt(values[:4])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-7


def test_dependent_and_constant_dimensions(spark):
    rng = np.random.default_rng(1)
    free = rng.standard_normal((300, 2))
    data = np.column_stack([free, free.sum(axis=1), np.full(300, 7.0)])
    model = fit_whitening(table(spark, data.tolist()).select("embedding"))
    assert len(model.explained) == 2 and model.explained.sum() == pytest.approx(1) and model.identity_error < 1e-9


def test_small_tables(spark):
    assert fit_whitening(table(spark, []).select("embedding")) is None
    assert len(fit_whitening(table(spark, [[1.0, 2.0]] * 3).select("embedding")).explained) == 0


def test_usable_vectors(spark):
    rows = table(spark, [[1.0, 2.0], [0.0, 0.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [3.0]])
    assert [r.vec_id for r in rows.where(is_finite()).orderBy("vec_id").collect()] == [0, 1, 7]
    assert usual_length(rows.where(is_finite())) == 2 and usual_length(rows.limit(0)) == 0
