"""Worked results of the literal seed rows (8 customers, 8 products, 15 orders)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import dashboard, quality, reports
from cartwheel.plans.maintenance import cascade_delete_customers, restrict_delete_products
from shop_rows import seed_tables

AS_OF = dt.date(2024, 5, 8)


@pytest.fixture(scope="module")
def shop(spark):
    return seed_tables(spark)


def test_churn_spending_and_rank(shop):
    customers, _, orders = shop
    churn = {r.customer_id: r for r in reports.customer_churn(customers, orders, AS_OF).collect()}
    spend = {r.customer_id: r for r in reports.customer_spending(customers, orders).collect()}
    ranks = {r.customer_id: r.spending_rank for r in reports.customer_spend_ranking(customers, orders).collect()}
    expected = {
        1: (2, "1359.97", "679.99", 3, "2024-02-15", 83, "At Risk"),
        2: (2, "489.98", "244.99", 4, "2024-03-05", 64, "At Risk"),
        3: (2, "1419.97", "709.99", 2, "2024-04-10", 28, "Active"),
        4: (2, "154.94", "77.47", 5, "2024-02-28", 70, "At Risk"),
        5: (2, "129.95", "64.98", 6, "2024-04-08", 30, "Active"),
        6: (3, "1759.97", "586.66", 1, "2024-03-22", 47, "At Risk"),
        7: (1, "29.99", "29.99", 8, "2023-12-20", 140, "Churned"),
        8: (1, "89.99", "89.99", 7, "2023-10-15", 206, "Churned"),
    }
    for cid, (n, spent, mean, rank, last, days, status) in expected.items():
        assert spend[cid].total_orders == n
        assert spend[cid].total_spent == Decimal(spent)
        assert spend[cid].avg_order_value == Decimal(mean)
        assert ranks[cid] == rank
        assert churn[cid].last_order_date == dt.date.fromisoformat(last)
        assert churn[cid].days_since_last_order == days
        assert churn[cid].customer_status == status


def test_churn_rows_sorted_by_days_descending(shop):
    customers, _, orders = shop
    days = [r.days_since_last_order for r in reports.customer_churn(customers, orders, AS_OF).collect()]
    assert days == sorted(days, reverse=True)


def test_mom_growth(shop):
    _, _, orders = shop
    rows = [tuple(r) for r in reports.mom_growth(orders).collect()]
    d = Decimal
    assert rows == [
        ("2023-10", d("89.99"), None, None, "First Month"),
        ("2023-12", d("29.99"), d("89.99"), d("-66.67"), "Decline"),
        ("2024-01", d("3064.92"), d("29.99"), d("10119.81"), "Growth"),
        ("2024-02", d("1849.95"), d("3064.92"), d("-39.64"), "Decline"),
        ("2024-03", d("239.95"), d("1849.95"), d("-87.03"), "Decline"),
        ("2024-04", d("159.96"), d("239.95"), d("-33.34"), "Decline"),
    ]


def test_revenue_kpis(shop):
    _, _, orders = shop
    r = reports.revenue_kpis(orders).first()
    assert (r.total_orders, r.total_revenue) == (15, Decimal("5434.76"))
    assert r.average_order_value_aov == r.avg_amount_per_row == Decimal("362.32")


def test_top_spenders_admits_nobody_below_twenty_customers(shop):
    customers, _, orders = shop
    assert reports.top_spenders(customers, orders).count() == 0
    best = reports.customer_spend_ranking(customers, orders).agg(F.min("percentile")).first()[0]
    assert best == Decimal("12.50")


def test_row_counts_and_first_orders(shop):
    customers, products, orders = shop
    counts = {r.table_name: r.row_count for r in reports.table_row_counts(customers, products, orders).collect()}
    assert counts == {"Customers": 8, "Products": 8, "Orders": 15}
    first = [r.order_id for r in reports.first_orders(orders, customers).collect()]
    assert first == [15, 14, 11, 1, 7, 3, 5, 12, 2, 8]


def test_mart_and_dashboard(shop):
    customers, products, orders = shop
    assert reports.customer_order_mart(customers, orders, AS_OF).count() == 15
    regional = {r.country: r.revenue for r in dashboard.regional_performance(customers, orders).collect()}
    assert regional == {
        "USA": Decimal("3149.93"),
        "Spain": Decimal("1419.97"),
        "UK": Decimal("579.97"),
        "Canada": Decimal("154.94"),
        "Australia": Decimal("129.95"),
    }
    product = {r.product_id: r.revenue for r in dashboard.product_performance(products, orders).collect()}
    assert [product[i] for i in range(1, 9)] == [
        Decimal(v) for v in ("3899.97", "179.94", "64.95", "799.98", "269.97", "179.97", "39.98", "0")
    ]


def test_checks(shop):
    customers, products, orders = shop
    early = sorted(r.order_id for r in quality.check_order_chronology(orders, customers).collect())
    assert early == [14, 15]
    assert quality.check_order_totals(orders, products).count() == 0


def test_cascade_and_restrict_delete(spark, shop, tmp_path):
    customers, products, orders = shop
    requests = spark.createDataFrame(
        [(1, 6, None, None, None), (2, None, 8, None, None)] + [(2 + i, None, i, None, None) for i in range(1, 8)],
        "request_id long, customer_id long, product_id long, reason string, requested_at timestamp",
    )
    counts = {
        r.table_name: r.rows_after
        for r in cascade_delete_customers(spark, requests, customers, orders, str(tmp_path / "cascade")).collect()
    }
    assert counts == {"customers": 7, "orders": 12}
    outcome = {
        r.product_id: r.outcome
        for r in restrict_delete_products(spark, requests, products, orders, str(tmp_path / "restrict")).collect()
    }
    assert outcome == {8: "deleted", **{i: "blocked" for i in range(1, 8)}}
    remaining = spark.read.parquet(str(tmp_path / "restrict" / "products"))
    assert sorted(r.product_id for r in remaining.collect()) == list(range(1, 8))
