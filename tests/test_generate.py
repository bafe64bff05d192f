"""Laws of the generated shop data and of the samplers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.sampling import bernoulli_sample, sample_with_replacement
from cartwheel.plans.quality import check_order_chronology, check_order_totals
from cartwheel.sources.extracts import read_extract

AS_OF = dt.date(2025, 6, 30)


def _rows(df, drop=("created_at",)):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_sample_with_replacement(spark, sf0001):
    customers = read_extract(spark, sf0001, "shop_customers")
    n_customers = customers.count()
    draws = sample_with_replacement(customers, 3000, 11, "customer_id")
    rows = draws.collect()
    assert sorted(r.draw for r in rows) == list(range(1, 3001))
    again = sample_with_replacement(customers.repartition(7), 3000, 11, "customer_id")
    assert _rows(again, drop=()) == _rows(draws, drop=())
    counts = Counter(r.customer_id for r in rows)
    assert len(counts) > n_customers * 0.9
    assert max(counts.values()) < 3000 / n_customers * 4


def test_sample_draws_every_row_alike_over_many_buckets(spark):
    # half of the rows are copies of one row, one column is null throughout
    rows = spark.range(400).select(F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("k"), F.lit(None).cast("string").alias("v"))
    drawn = sample_with_replacement(rows, 40_000, 5, "k", rows_per_bucket=50)
    counts = Counter(r.k for r in drawn.collect())
    assert sum(counts.values()) == 40_000 and len(counts) == 201
    assert abs(counts.pop(0) - 20_000) < 5 * math.sqrt(40_000 / 4)
    # chi-square over 200 single rows, each expected 100 times: mean 200, deviation about 20
    assert 110 < sum((n - 100) ** 2 / 100 for n in counts.values()) < 300


def test_bernoulli_sample_bounds(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select(
        "*", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_r")
    ).where(F.col("order_date").isNotNull())
    f = 0.05
    kept = bernoulli_sample(orders, f, 42, ["_f", "_r"])
    per_year = {r[0]: r[1] for r in orders.groupBy(F.year("order_date")).count().collect()}
    got = {r[0]: r[1] for r in kept.groupBy(F.year("order_date")).count().collect()}
    for year, n in per_year.items():
        assert abs(got.get(year, 0) - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1
    assert _rows(kept.drop("_f", "_r"), drop=()) == _rows(bernoulli_sample(orders.repartition(3), f, 42, ["_f", "_r"]).drop("_f", "_r"), drop=())
