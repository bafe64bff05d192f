"""Loads, deletes, signups, order versions, the monthly table and exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import maintenance
from cartwheel.schema import ORDER_COLUMNS
from cartwheel.sources.extracts import read_extract, read_shop
from cartwheel.sources.layout import write_clustered_orders
from shop_rows import D, customers, orders


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_is_repeatable_and_switches_tables(spark, sf0001, tmp_path):
    raw = read_shop(spark, sf0001)
    first = maintenance.load_shop_tables(spark, raw, "load_test_db", str(tmp_path / "a"))
    second = maintenance.load_shop_tables(spark, raw, "load_test_db", str(tmp_path / "b"))
    assert _bag(first.counts) == _bag(second.counts)
    for table in ("customers", "products", "orders"):
        a = spark.read.parquet(first.locations[table])
        b = spark.read.parquet(second.locations[table])
        assert _bag(a) == _bag(b)
    assert spark.table("load_test_db.orders").count() == spark.read.parquet(second.locations["orders"]).count()
    loaded = spark.read.parquet(second.locations["orders"])
    assert dict(loaded.dtypes)["total_amount"] == "decimal(10,2)"
    quarantined = spark.read.parquet(str(tmp_path / "b" / "quarantine" / "orders"))
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    rejected = {r.table_name: r.rows_rejected for r in second.counts.collect()}
    assert rejected == {t: spark.read.parquet(str(tmp_path / "b" / "quarantine" / t)).count() for t in rejected}


def test_signups_rerun_adds_nothing(spark, sf0001, tmp_path):
    location = str(tmp_path / "customers")
    read_extract(spark, sf0001, "shop_customers").write.parquet(location)
    signups = read_extract(spark, sf0001, "customer_signups")
    first = maintenance.append_customer_signups(
        spark, signups, spark.read.parquet(location), location, str(tmp_path / "q1")
    )
    added = first.where(F.col("status") == "added").count()
    assert added > 0
    ids = sorted(r.customer_id for r in first.where(F.col("status") == "added").collect())
    assert ids == list(range(ids[0], ids[0] + added))
    again = maintenance.append_customer_signups(
        spark, signups, spark.read.parquet(location), location, str(tmp_path / "q2")
    )
    assert again.where(F.col("status") == "added").count() == 0


def test_signup_statuses(spark, tmp_path):
    # Made-up signup lines and customers for the test.
    existing = customers(spark, [(5, "Old", "Zoë@Example.com", "UK", D("2024-01-01"))])
    ts = dt.datetime(2026, 4, 1, 12, 0)
    lines = spark.createDataFrame(
        [
            (1, 1, "A", "zoe@example.com", "UK", D("2026-04-01"), ts),
            (1, 2, "B", "new@example.com", None, D("2026-04-01"), ts),
            (1, 3, "C", "NEW@example.com", None, D("2026-04-01"), ts + dt.timedelta(seconds=1)),
            (1, 4, None, "x@example.com", None, D("2026-04-01"), ts),
            (2, 1, "D", "y" * 101, None, D("2026-04-01"), ts),
            (2, 2, "E", "other@example.com", None, D("2026-04-01"), ts + dt.timedelta(seconds=2)),
        ],
        "batch_id long, line_no int, customer_name string, email string, country string, registration_date date, submitted_at timestamp",
    )
    result = {(r.batch_id, r.line_no): (r.status, r.customer_id) for r in maintenance.classify_signups(lines, existing).collect()}
    assert result == {
        (1, 1): ("existing_email", None),
        (1, 2): ("added", 6),
        (1, 3): ("repeated_email", None),
        (1, 4): ("missing_field", None),
        (2, 1): ("too_long", None),
        (2, 2): ("added", 7),
    }


def test_incremental_monthly_table_is_idempotent(spark, sf0001, tmp_path):
    rows = read_extract(spark, sf0001, "shop_orders")
    parts = rows.randomSplit([0.5, 0.2, 0.3], seed=2)
    slices = [(1, parts[0]), (2, parts[1]), (2, parts[1]), (3, parts[2]), (1, parts[0])]
    table = maintenance.incremental_monthly_revenue(spark, slices, str(tmp_path / "monthly"))
    batch = rows.where(F.col("order_date").isNotNull()).groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("rev"), F.count(F.lit(1)).alias("n")
    )
    expected = sorted((r.m, r.rev, r.n) for r in batch.collect())
    got = sorted((r.revenue_month, r.monthly_revenue, r.rows) for r in table.collect())
    assert got == expected


def test_mart_export_partitions(spark, sf0001, tmp_path):
    shop = read_shop(spark, sf0001)
    mart = maintenance.mart_for_export(shop.customers, shop.orders, dt.date(2026, 7, 1))
    out = str(tmp_path / "mart")
    result = maintenance.export_mart_by_month(mart, out)
    assert result.agg(F.sum("rows")).first()[0] == mart.count()
    assert result.where(F.col("order_month").isNull()).count() == 1


def test_clustered_layout_reads_back_and_prunes(spark, sf0001, tmp_path):
    rows = read_extract(spark, sf0001, "shop_orders")
    back = write_clustered_orders(spark, rows, "layout_db", "orders_clustered", str(tmp_path / "o"), "v1", 16)
    assert _bag(back) == _bag(rows.select(*ORDER_COLUMNS))
    plan = back.where(F.col("order_date") >= F.lit(D("2026-01-01")))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    files = spark.read.parquet(str(tmp_path / "o")).select(
        F.col("_metadata.file_path").alias("f"), "order_year", "customer_id"
    )
    spans = files.groupBy("order_year", "f").agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
    by_year: dict = {}
    for r in spans.collect():
        if r.lo is not None:
            by_year.setdefault(r.order_year, []).append((r.lo, r.hi))
    for ranges in by_year.values():
        ranges.sort()
        assert all(c >= b for (a, b), (c, d) in zip(ranges, ranges[1:]))


def test_cascade_keeps_null_customers_and_counts_repeats(spark, tmp_path):
    cust = customers(spark, [(1, "a", "a@x", None, D("2024-01-01")), (2, "b", "b@x", None, D("2024-01-01"))])
    ords = orders(
        spark,
        [
            (1, 1, 1, D("2024-02-01"), 1, Decimal("1.00")),
            (1, 1, 1, D("2024-02-01"), 1, Decimal("1.00")),
            (2, None, 1, D("2024-02-01"), 1, Decimal("1.00")),
            (3, 9, 1, D("2024-02-01"), 1, Decimal("1.00")),
        ],
    )
    requests = spark.createDataFrame(
        [(1, 1, None, None, None), (2, 1, None, None, None), (3, 9, None, None, None), (4, None, None, None, None)],
        "request_id long, customer_id long, product_id long, reason string, requested_at timestamp",
    )
    counts = {r.table_name: tuple(r)[1:] for r in maintenance.cascade_delete_customers(spark, requests, cust, ords, str(tmp_path)).collect()}
    assert counts == {"customers": (2, 1, 1), "orders": (4, 3, 1)}


def test_recreating_the_database_never_drops_managed_tables(spark, tmp_path):
    import pytest

    from cartwheel.sources.catalog import ManagedTableFound, create_shop_database

    own_folder = tmp_path / "users_database"
    own_folder.mkdir()
    (own_folder / "notes.txt").write_text("kept")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS guard_db LOCATION '{own_folder}'")
    spark.sql("CREATE TABLE IF NOT EXISTS guard_db.keep (a INT) USING parquet")
    with pytest.raises(ManagedTableFound):
        create_shop_database(spark, "guard_db", str(tmp_path))
    assert spark.catalog.tableExists("guard_db.keep")
    spark.sql("DROP TABLE guard_db.keep")
    create_shop_database(spark, "guard_db", str(tmp_path / "run"))
    assert {t.name for t in spark.catalog.listTables("guard_db")} == {"customers", "products", "orders"}
    assert (own_folder / "notes.txt").read_text() == "kept"


def test_mart_view_matches_the_dataframe_mart_and_follows_the_day(spark, sf0001, tmp_path):
    from cartwheel.plans import reports
    from cartwheel.sources.catalog import register_extracts, switch_tables

    register_extracts(spark, sf0001, "mart_view_db")
    as_of = dt.date(2026, 7, 1)
    shop = read_shop(spark, sf0001)

    def set_day(day, location):
        spark.createDataFrame([(day,)], "day date").write.parquet(location)
        switch_tables(spark, {"mart_view_db.report_day": location})

    set_day(as_of, str(tmp_path / "first"))
    view = reports.publish_mart_view(
        spark, "mart_view_db.vw_mart", "mart_view_db.customers", "mart_view_db.orders", "mart_view_db.report_day"
    )
    expected = reports.customer_order_mart(shop.customers, shop.orders, as_of)
    assert view.columns == expected.columns
    assert _bag(view) == _bag(expected)
    later = as_of + dt.timedelta(days=45)
    set_day(later, str(tmp_path / "second"))
    assert _bag(spark.table("mart_view_db.vw_mart")) == _bag(reports.customer_order_mart(shop.customers, shop.orders, later))


def test_reports_leave_the_maintained_tables_alone(spark, sf0001):
    from cartwheel.jobs import maintenance as jobs
    from cartwheel.jobs import reports as report_jobs

    jobs.load_shop_tables(spark, sf0001)
    removed = {r.table_name: r.rows_removed for r in jobs.cascade_delete_customers(spark, sf0001, "shop").collect()}
    assert removed["customers"] > 0
    kept = spark.table("shop.customers").count()
    first = jobs.append_customer_signups(spark, sf0001, "shop").where("status = 'added'").count()
    assert first > 0 and spark.table("shop.customers").count() == kept + first
    assert jobs.append_customer_signups(spark, sf0001, "shop").where("status = 'added'").count() == 0
    report_jobs.customer_order_mart(spark, sf0001).count()
    jobs.cascade_delete_customers(spark, sf0001)
    requests = read_extract(spark, sf0001, "delete_requests")
    assert spark.table("shop.customers").count() == kept + first
    assert spark.table("shop.customers").join(requests, "customer_id", "left_semi").count() == 0


def test_cleaned_tables_need_no_second_cleaning(spark, sf0001):
    from cartwheel.jobs import maintenance as jobs
    from cartwheel.sources.catalog import register_extracts

    register_extracts(spark, sf0001, "cleaning_db")
    before = spark.table("cleaning_db.orders").agg(F.count("*"), F.sum("total_amount")).first()
    jobs.merge_duplicate_accounts(spark, sf0001, "cleaning_db")
    jobs.standardise_labels(spark, sf0001, "cleaning_db")
    assert spark.table("cleaning_db.orders").agg(F.count("*"), F.sum("total_amount")).first() == before
    assert jobs.merge_duplicate_accounts(spark, sf0001, "cleaning_db").count() == 0
    assert jobs.standardise_labels(spark, sf0001, "cleaning_db").where("stored_value <> standard_value").count() == 0


def test_cluster_settings_scale_with_input():
    from cartwheel.session import cluster_settings

    small, big = cluster_settings(10 * 2**30), cluster_settings(100 * 2**40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)


def test_merging_slices_into_the_versions_table(spark, sf0001, tmp_path):
    from cartwheel.operators.versions import current_orders

    rows, table = read_extract(spark, sf0001, "shop_orders"), "versions_db.orders"
    whole = _bag(current_orders(rows))
    parts = rows.randomSplit([0.5, 0.3, 0.2], seed=8)
    for k, part in enumerate((parts[2], parts[0], parts[1], parts[0])):
        maintenance.merge_into_orders_table(spark, table, part, str(tmp_path / str(k)), buckets=8)
    assert _bag(spark.table(table).select(rows.columns)) == whole
    again = maintenance.merge_into_orders_table(spark, table, rows, str(tmp_path / "again"), buckets=8)
    assert _bag(again) == whole
    assert maintenance.merge_into_orders_table(spark, table, rows.limit(0), str(tmp_path / "none")).count() == len(whole)


def test_order_versions_are_found_under_their_table_name(spark, sf0001):
    from cartwheel.jobs import maintenance as jobs

    for _ in range(2):
        found = jobs.upsert_order_versions(spark, sf0001)
        assert found.count() > 0 and spark.table("shop.orders_current").count() == found.count()


def _files(spark, table):
    return set(spark.table(table).select("_metadata.file_path").distinct().toPandas()["file_path"])


def test_deletes_rewrite_only_the_buckets_they_touch(spark, sf0001, tmp_path):
    from cartwheel.sources.catalog import register_extracts, shop_table

    register_extracts(spark, sf0001, "bucket_db")
    tables = {table: f"bucket_db.{table}" for table in ("customers", "orders")}
    raw = read_extract(spark, sf0001, "shop_orders")
    gone: list[int | None] = []

    def delete(*ids):
        requests = spark.createDataFrame([(k,) for k in ids], "customer_id long")
        gone.extend(ids)
        run = str(tmp_path / str(len(gone)))
        counts = maintenance.cascade_delete_customers(spark, requests, spark.table(tables["customers"]), shop_table(spark, tables["orders"]), run, tables, 8).collect()
        left = raw.where(F.coalesce(~F.col("customer_id").isin([k for k in gone if k is not None]), F.lit(True)))
        assert _bag(shop_table(spark, tables["orders"])) == _bag(left) and counts[1].rows_after == left.count()
        return counts

    buyer = raw.where("customer_id > 1").agg(F.min("customer_id")).first()[0]
    assert delete(buyer, None)[1].rows_removed > 0
    before = _files(spark, tables["orders"])
    assert delete(1)[1].rows_removed > 0  # the largest buyer
    after = _files(spark, tables["orders"])
    assert len({f.split("bucket=")[1].split("/")[0] for f in before - after}) == 1 and before & after
    assert delete(10**9)[1].rows_removed == 0 and _files(spark, tables["orders"]) == after


def test_a_table_may_lose_all_its_rows(spark, tmp_path):
    from shop_rows import customers, orders

    from cartwheel.sources.catalog import switch_tables

    tables = {"customers": "emptied_db.customers", "orders": "emptied_db.orders"}
    customers(spark, [(1, "A", "a@example.com", None, D("2024-01-01"))]).write.parquet(str(tmp_path / "c"))
    orders(spark, [(1, 1, 1, D("2024-02-01"), 1, Decimal("1.00"))]).write.parquet(str(tmp_path / "o"))
    switch_tables(spark, {tables["customers"]: str(tmp_path / "c"), tables["orders"]: str(tmp_path / "o")})
    requests = spark.createDataFrame([(1,)], "customer_id long")
    maintenance.cascade_delete_customers(spark, requests, spark.table(tables["customers"]), spark.table(tables["orders"]), str(tmp_path / "run"), tables)
    assert spark.table(tables["orders"]).count() == 0 and spark.table(tables["customers"]).count() == 0


def test_monthly_table_goes_on_from_earlier_runs(spark, sf0001, tmp_path):
    rows = read_extract(spark, sf0001, "shop_orders")
    old, new = rows.where("order_id % 3 = 0"), rows.where("order_id % 3 > 0")
    table = "monthly_db.revenue_state"
    maintenance.incremental_monthly_revenue(spark, [(1, old)], str(tmp_path / "first"), table)
    maintenance.incremental_monthly_revenue(spark, [(1, old), (2, new)], str(tmp_path / "second"), table)
    kept = maintenance.monthly_revenue_table(spark.table(table))
    assert _bag(kept) == _bag(maintenance.incremental_monthly_revenue(spark, [(1, rows)], str(tmp_path / "whole")))


def test_switching_refuses_other_columns(spark, tmp_path):
    from cartwheel.sources.catalog import ColumnsDiffer, switch_tables

    spark.range(3).write.parquet(str(tmp_path / "long"))
    spark.range(3).selectExpr("cast(id as string) as id").write.parquet(str(tmp_path / "text"))
    switch_tables(spark, {"switch_db.numbers": str(tmp_path / "long")})
    with pytest.raises(ColumnsDiffer):
        switch_tables(spark, {"switch_db.numbers": str(tmp_path / "text")})
    assert spark.table("switch_db.numbers").agg(F.sum("id")).first()[0] == 3


def test_a_lost_file_fails_the_row_count_check(spark, sf0001, tmp_path):
    from cartwheel.plans.quality import CheckFailed, check_recorded_row_counts

    maintenance.load_shop_tables(spark, read_shop(spark, sf0001), "counted_db", str(tmp_path))
    assert all(r.matches and r.actual_count > 0 for r in check_recorded_row_counts(spark, "counted_db").collect())
    next(path for path in (tmp_path / "orders").glob("part-*.parquet")).unlink()  # written by this test
    spark.catalog.refreshTable("counted_db.orders")
    with pytest.raises(CheckFailed, match="Orders"):
        check_recorded_row_counts(spark, "counted_db")
    maintenance.cascade_delete_customers(
        spark, spark.createDataFrame([(1,)], "customer_id long"), spark.table("counted_db.customers"), spark.table("counted_db.orders"),
        str(tmp_path / "run"), {"customers": "counted_db.customers", "orders": "counted_db.orders"},
    )
    with pytest.raises(CheckFailed, match="no row count"):
        check_recorded_row_counts(spark, "counted_db")
