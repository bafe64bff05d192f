"""Streaming jobs: results equal the batch definition, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import reports
from cartwheel.sources.extracts import read_extract
from cartwheel.streaming import orders as streams
from cartwheel.streaming import signups


@pytest.fixture(scope="module")
def slices(spark, sf0001, tmp_path_factory):
    """The order extract split into three files, arriving one at a time."""
    folder = tmp_path_factory.mktemp("stream_slices")
    rows = read_extract(spark, sf0001, "shop_orders")
    parts = rows.randomSplit([0.4, 0.3, 0.3], seed=9)
    paths = []
    for i, part in enumerate(parts):
        out = folder / f"part{i}"
        part.coalesce(1).write.parquet(str(out))
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        paths.append(out / name)
    return rows, paths


def _deliver(paths, folder, upto):
    for i, p in enumerate(paths[:upto]):
        target = folder / f"shop_orders_{i:03d}.parquet"
        if not target.exists():
            target.write_bytes(p.read_bytes())


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_survives_restart_exactly_once(spark, slices, tmp_path):
    rows, paths = slices
    source, work = tmp_path / "in", tmp_path / "work"
    source.mkdir()
    _deliver(paths, source, 2)
    streams.ingest_orders(spark, str(source), str(work), max_files=1)
    _deliver(paths, source, 3)
    result = streams.ingest_orders(spark, str(source), str(work), max_files=1)
    assert _bag(result) == _bag(rows)


def test_dedupe_keeps_each_distinct_row_once(spark, slices, tmp_path):
    rows, paths = slices
    source, work = tmp_path / "in", tmp_path / "work"
    source.mkdir()
    _deliver(paths, source, 1)
    streams.dedupe_orders(spark, str(source), str(work))
    _deliver(paths, source, 3)
    result = streams.dedupe_orders(spark, str(source), str(work), max_files=1)
    assert _bag(result) == _bag(rows.distinct())


def test_kpis_and_last_order_after_restart(spark, slices, tmp_path):
    rows, paths = slices
    source, work = tmp_path / "in", tmp_path / "work"
    source.mkdir()
    _deliver(paths, source, 2)
    streams.revenue_kpis(spark, str(source), str(work), max_files=1)
    streams.customer_last_order(spark, str(source), str(work), max_files=1)
    _deliver(paths, source, 3)
    kpis = streams.revenue_kpis(spark, str(source), str(work), max_files=1)
    assert _bag(kpis) == _bag(reports.revenue_kpis(rows))
    after_each = spark.read.parquet(str(work / "kpis")).orderBy("micro_batch").drop("micro_batch").collect()
    arrived = [spark.read.parquet(*map(str, paths[:n])) for n in (1, 2, 3)]
    assert [tuple(r) for r in after_each] == [tuple(reports.revenue_kpis(some).first()) for some in arrived]
    last = streams.customer_last_order(spark, str(source), str(work), max_files=1)
    expected = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("order_rows"))
        .where(F.col("last_order_date").isNotNull())
    )
    assert _bag(last) == _bag(expected)


def test_kpis_before_the_first_order(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    assert _bag(streams.revenue_kpis(spark, str(source), str(tmp_path / "work"))) == [(0, None, None, None)]


def test_daily_split_over_several_batches(spark, slices, tmp_path):
    rows, paths = slices
    source, work = tmp_path / "in", tmp_path / "work"
    source.mkdir()
    _deliver(paths, source, 3)
    daily = streams.daily_revenue_late_split(spark, str(source), str(work), max_files=1)
    on_time = rows.where(
        F.col("order_date").isNotNull()
        & F.col("created_at").isNotNull()
        & (F.unix_seconds("created_at") <= F.unix_date("order_date").cast("long") * 86400 + 168 * 3600)
    )
    expected = on_time.groupBy("order_date").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("rows")
    )
    assert _bag(daily) == _bag(expected)
    late = spark.read.parquet(str(work / "late")).drop("micro_batch")
    rejected = spark.read.parquet(str(work / "quarantine")).drop("micro_batch")
    assert late.count() + rejected.count() + on_time.count() == rows.count()


def test_signup_intake_restart_adds_nothing_twice(spark, sf0001, tmp_path):
    lines = read_extract(spark, sf0001, "customer_signups")
    customers = read_extract(spark, sf0001, "shop_customers")
    source, work = tmp_path / "in", tmp_path / "work"
    source.mkdir()
    first, second = lines.randomSplit([0.5, 0.5], seed=4)
    for i, part in enumerate((first, second)):
        part.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
    files = [next((tmp_path / f"p{i}").glob("*.parquet")) for i in range(2)]
    (source / "customer_signups_000.parquet").write_bytes(files[0].read_bytes())
    signups.signup_intake(spark, str(source), str(work), customers)
    (source / "customer_signups_001.parquet").write_bytes(files[1].read_bytes())
    counts = {r.status: r.lines for r in signups.signup_intake(spark, str(source), str(work), customers).collect()}
    assert sum(counts.values()) == lines.count()
    added = signups.added_customers(spark, str(work))
    assert added.count() == counts.get("added", 0)
    assert added.select("customer_id").distinct().count() == added.count()
    assert added.agg(F.min("customer_id")).first()[0] > customers.agg(F.max("customer_id")).first()[0]
    assert _bag(signups.customer_table(spark, str(work))) == _bag(customers.unionByName(added))


def test_customer_status_as_of(spark, slices, tmp_path):
    rows, paths = slices
    source, work = tmp_path / "in", tmp_path / "work"
    source.mkdir()
    _deliver(paths, source, 3)
    as_of = dt.date(2026, 7, 1)
    got = streams.customer_status(spark, str(source), str(work), as_of)
    expected = reports.customer_churn(
        rows.select(F.col("customer_id"), F.lit("n").alias("customer_name"), F.lit("e").alias("email")).where(F.col("customer_id").isNotNull()).distinct(),
        rows,
        as_of,
    ).where(F.col("last_order_date").isNotNull()).select("customer_id", "last_order_date", "days_since_last_order", "customer_status")
    assert _bag(got) == _bag(expected)


def test_customer_status_moves_with_the_day_without_new_orders(spark, slices, tmp_path):
    _, paths = slices
    source, work = tmp_path / "in", tmp_path / "work"
    source.mkdir()
    _deliver(paths, source, 3)
    first = streams.customer_status(spark, str(source), str(work), dt.date(2026, 7, 1)).agg(F.sum("days_since_last_order"), F.count("*")).first()
    later = streams.customer_status(spark, str(source), str(work), dt.date(2026, 7, 11))
    assert later.agg(F.sum("days_since_last_order")).first()[0] == first[0] + 10 * first[1]
