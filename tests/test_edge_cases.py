"""Edge cases of the report semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.plans import dashboard, quality, reports
from shop_rows import D, customers, orders

AS_OF = dt.date(2024, 6, 30)


def _buyers(spark, n):
    return customers(spark, [(i, f"name {i}", f"c{i}@example.com", "X", D("2020-01-01")) for i in range(1, n + 1)])


def test_customer_without_orders(spark):
    cust = _buyers(spark, 2)
    ords = orders(spark, [(1, 1, 1, D("2024-06-01"), 1, Decimal("5.00"))])
    churn = {r.customer_id: r.customer_status for r in reports.customer_churn(cust, ords, AS_OF).collect()}
    assert churn[2] == "Active"
    mart = [r for r in reports.customer_order_mart(cust, ords, AS_OF).collect() if r.customer_id == 2]
    assert len(mart) == 1 and mart[0].churn_status == "Churned" and mart[0].order_id is None
    spending = {r.customer_id: r for r in reports.customer_spending(cust, ords).collect()}
    assert spending[2].total_orders == 0 and spending[2].total_spent is None


def test_strict_thresholds(spark):
    offsets = {1: -1, 2: 30, 3: 31, 4: 90, 5: 91}
    cust = _buyers(spark, 5)
    ords = orders(
        spark,
        [(i, i, 1, AS_OF - dt.timedelta(days=d), 1, Decimal("1.00")) for i, d in offsets.items()],
    )
    status = {r.customer_id: r.customer_status for r in reports.customer_churn(cust, ords, AS_OF).collect()}
    assert status == {1: "Active", 2: "Active", 3: "At Risk", 4: "At Risk", 5: "Churned"}


def _spend(spark, amounts, n_customers):
    cust = _buyers(spark, n_customers)
    ords = orders(spark, [(i, i, 1, D("2024-01-01"), 1, Decimal(a)) for i, a in enumerate(amounts, start=1)])
    return cust, ords


def test_top_five_percent_sizes(spark):
    for n, expected in ((19, 0), (20, 1), (1019, 51)):
        cust, ords = _spend(spark, [f"{i}.00" for i in range(1, n + 1)], n)
        assert reports.top_spenders(cust, ords, buckets=4).count() == expected


def test_top_five_percent_ties_and_no_orders(spark):
    cust, ords = _spend(spark, ["99.00", "99.00", "99.00"] + [f"{i}.00" for i in range(1, 18)], 20)
    assert reports.top_spenders(cust, ords).count() == 3
    cust = _buyers(spark, 20)
    ords = orders(spark, [])
    rows = reports.top_spenders(cust, ords).collect()
    assert len(rows) == 20 and {r.spending_rank for r in rows} == {1}


def test_growth_gaps_flat_and_zero_months(spark):
    ords = orders(spark, [(1, 1, 1, D("2024-01-05"), 1, Decimal("10.00")), (2, 1, 1, D("2024-03-05"), 1, Decimal("20.00"))])
    rows = reports.mom_growth(ords).collect()
    assert [r.month_year for r in rows] == ["2024-01", "2024-03"]
    assert rows[1].previous_month_revenue == Decimal("10.00")
    amounts = ["100.00", "100.00", "0.00", "50.00"]
    ords = orders(spark, [(i, 1, 1, dt.date(2024, i, 1), 1, Decimal(a)) for i, a in enumerate(amounts, start=1)])
    rows = reports.mom_growth(ords).collect()
    assert [r.mom_growth_percentage for r in rows] == [None, Decimal("0.00"), Decimal("-100.00"), None]
    assert [r.trend for r in rows] == ["First Month", "Decline", "Decline", "Decline"]


def test_order_value_versus_row_mean(spark):
    ords = orders(
        spark,
        [
            (1, 1, 1, D("2024-01-01"), 1, Decimal("10.00")),
            (1, 1, 2, D("2024-01-01"), 1, Decimal("20.00")),
            (2, 1, 1, D("2024-01-02"), 1, Decimal("30.00")),
        ],
    )
    r = reports.revenue_kpis(ords).first()
    assert r.average_order_value_aov == Decimal("30.00") and r.avg_amount_per_row == Decimal("20.00")


def test_rounding_is_done_once(spark):
    ords = orders(spark, [(1, 1, 1, D("2024-01-01"), 1, Decimal("1.00")), (2, 1, 1, D("2024-01-01"), 1, Decimal("1.01"))])
    assert reports.revenue_kpis(ords).first().avg_amount_per_row == Decimal("1.01")
    rows = spark.range(20001).select(
        F.col("id").alias("order_id"),
        F.lit(1).cast("long").alias("customer_id"),
        F.lit(1).cast("long").alias("product_id"),
        F.lit(D("2024-01-01")).alias("order_date"),
        F.lit(1).alias("quantity"),
        F.when(F.col("id") < 10000, F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal("0.00"))).cast("decimal(12,2)").alias("total_amount"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )
    assert reports.revenue_kpis(rows).first().avg_amount_per_row == Decimal("0.00")
    assert rows.agg(F.round(F.avg("total_amount"), 2)).first()[0] == Decimal("0.01")


def test_no_orders_at_all(spark):
    empty = orders(spark, [])
    r = reports.revenue_kpis(empty).collect()
    assert len(r) == 1 and tuple(r[0]) == (0, None, None, None)
    assert reports.mom_growth(empty).count() == 0


def test_churn_segments_count_customers_once(spark):
    cust = _buyers(spark, 1)
    ords = orders(spark, [(i, 1, 1, D("2024-06-01"), 1, Decimal("1.00")) for i in range(1, 4)])
    rows = dashboard.churn_segments(cust, ords, AS_OF).collect()
    assert [(r.churn_status, r.customers, r.revenue) for r in rows] == [("Active", 1, Decimal("3.00"))]


def test_chronology_same_day_is_valid(spark):
    cust = customers(spark, [(1, "a", "a@example.com", "X", D("2024-03-10"))])
    ords = orders(spark, [(1, 1, 1, D("2024-03-10"), 1, Decimal("1.00")), (2, 1, 1, D("2024-03-09"), 1, Decimal("1.00"))])
    rows = quality.check_order_chronology(ords, cust).collect()
    assert [(r.order_id, r.days_early) for r in rows] == [(2, 1)]


def test_first_orders_skips_many_unknown_customers(spark):
    from cartwheel.plans import reports as r

    cust = _buyers(spark, 3)
    rows = [(i, 9, 1, D("2024-01-01"), 1, Decimal("1.00")) for i in range(1, 200)]
    rows += [(1000 + i, i, 1, D("2024-02-01"), 1, Decimal("1.00")) for i in (1, 2, 3)]
    got = [x.order_id for x in r.first_orders(orders(spark, rows), cust, n=2).collect()]
    assert got == [1001, 1002]


def test_rows_without_an_order_id_are_no_orders(spark):
    from cartwheel.plans.lifecycle import customer_lifetime_value

    rows = [(1, 1, 1, D("2024-06-01"), 1, Decimal("5.00")), (None, 1, 1, D("2024-06-01"), 1, Decimal("3.00"))]
    value = customer_lifetime_value(_buyers(spark, 1), orders(spark, rows), AS_OF).first()
    assert (value.orders_12m, value.projected_spend_12m) == (1, Decimal("8.00"))


def test_cross_filter_counts_an_order_once_in_every_total(spark):
    cust = customers(spark, [(k, "A", f"c{k}@example.com", country, D("2020-01-01")) for k, country in ((1, "X"), (2, "Y"), (3, None), (4, "Z"))])
    day = AS_OF - dt.timedelta(days=1)
    rows = [(7, 1), (7, 2), (7, 2), (-7, 1), (0, 1), (40_000, 3), (None, 3), (8, 99), (9, None)]
    found = dashboard.cross_filter_kpis(cust, orders(spark, [(k, who, 1, day, 1, Decimal("1.00")) for k, who in rows]), AS_OF)
    counts = {(r.country, r.churn_status, r.grouping_level): (r.revenue, r.orders) for r in found.collect()}
    assert counts[None, None, 3] == (7, 4) and counts[None, "Active", 2 if (None, "Active", 2) in counts else 1] == (7, 4)
    assert counts["X", "Active", 0] == (3, 3) and counts["Y", "Active", 0] == (2, 1) and counts[None, "Active", 0] == (2, 1)
    assert counts["Z", "Churned", 0] == (None, 0) and counts["X", None, 2] == (3, 3)
