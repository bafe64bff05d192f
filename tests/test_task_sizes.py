"""What a task holds and what a load moves doesn't grow faster than the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import lineage, spread
from cartwheel.plans import dashboard, maintenance, models, order_audit, reports
from cartwheel.sources.extracts import read_shop

CUTOFF = dt.date(2026, 7, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        pytest.param(dashboard.regional_performance, id="regional_performance"),
        pytest.param(dashboard.revenue_trend, id="revenue_trend"),
        pytest.param(lambda customers, orders: models.propensity_features(customers, orders, CUTOFF), id="propensity_features"),
    ],
)
def test_more_orders_are_grouped_by_more_tasks(spark, sf0001, monkeypatch, report):
    shop = read_shop(spark, sf0001)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    tasks = -(-shop.orders.count() // 100)
    got = report(shop.customers, shop.orders)
    assert "order_id#" in _plan(got) and f", {tasks}), REPARTITION_BY_NUM" in _plan(got)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10**9)
    assert sorted(map(str, got.collect())) == sorted(map(str, report(shop.customers, shop.orders).collect()))


def test_order_audit_shuffles_orders_once_by_order_id(spark, sf0001, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    shop = read_shop(spark, sf0001)
    plan = _plan(order_audit.audit_orders(shop.orders, shop.customers, shop.products))
    assert plan.count("hashpartitioning(order_id#") == 1


def test_loading_writes_no_whole_table_as_checkpoint(spark, sf0001, tmp_path, monkeypatch):
    def refuse(df):
        raise AssertionError("a whole table was checkpointed")

    monkeypatch.setattr(maintenance, "checkpointed", refuse)
    loaded = maintenance.load_shop_tables(spark, read_shop(spark, sf0001), "stored_db", str(tmp_path))
    assert {r.table_name for r in loaded.counts.collect()} == {"customers", "products", "orders"}


def test_top_spenders_take_totals_at_hand(spark, sf0001):
    shop = read_shop(spark, sf0001)
    totals = lineage.stored(reports.customer_order_totals(shop.orders))
    got = reports.top_spenders(shop.customers, shop.orders.limit(0), totals=totals).collect()
    assert got and got == reports.top_spenders(shop.customers, shop.orders).collect()
