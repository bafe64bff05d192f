"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from cartwheel.plans import reports
from cartwheel.sources.extracts import read_shop

AS_OF = "2026-07-01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return read_shop(spark, sf001)


def test_customer_grain_reports_do_not_gather_rows_in_one_partition(shop):
    c, o = shop.customers, shop.orders
    for df in (reports.customer_spending(c, o), reports.customer_last_order(c, o), reports.customer_order_mart(c, o, AS_OF)):
        assert "SinglePartition" not in _plan(df)


def test_orders_are_aggregated_before_joining_customers(shop):
    plan = _plan(reports.customer_spending(shop.customers, shop.orders))
    join_at = plan.find("Join")
    assert plan.find("HashAggregate", join_at) > join_at
