"""Roll-ups add up to the headline figures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import dashboard, reports
from cartwheel.sources.extracts import read_shop

AS_OF = "2026-07-01"


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return read_shop(spark, sf001)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_monthly_revenue_adds_up_to_dated_revenue(shop):
    dated = shop.orders.where(F.col("order_date").isNotNull())
    assert _total(reports.monthly_revenue(shop.orders), "monthly_revenue") == _total(dated, "total_amount")
    assert _total(reports.revenue_kpis(shop.orders), "total_revenue") == _total(shop.orders, "total_amount")


def test_regional_and_churn_revenue_add_up_to_the_mart(shop):
    mart = reports.customer_order_mart(shop.customers, shop.orders, AS_OF)
    mart_total = _total(mart, "order_total_value")
    assert _total(dashboard.regional_performance(shop.customers, shop.orders), "revenue") == mart_total
    assert _total(dashboard.churn_segments(shop.customers, shop.orders, AS_OF), "revenue") == mart_total
    segments = dashboard.churn_segments(shop.customers, shop.orders, AS_OF)
    assert _total(segments, "customers") == shop.customers.count()
    cube = dashboard.cross_filter_kpis(shop.customers, shop.orders, AS_OF)
    assert cube.where(F.col("grouping_level") == 3).first().revenue == mart_total
