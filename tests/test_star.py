"""The star schema loses no order row and joins each to one member per dimension."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartwheel.plans.star import build_star_schema, revenue_by_month_country_category
from shop_rows import customers, orders, products


def build(spark, path, rows, database=None):
    known = customers(spark, [(k, "A", f"a{k}@example.com", country, dt.date(2025, 1, 1)) for k, country in ((1, "FR"), (2, None), (-5, "FR"))])
    sold = products(spark, [(k, "P", category, Decimal(5), 1) for k, category in ((7, "Toys"), (8, None))])
    return build_star_schema(spark, known, sold, orders(spark, [(*row[:5], row[5] and Decimal(row[5])) for row in rows]), path, 2, database)


ROWS = [
    (1, 1, 7, dt.date(2026, 1, 5), 2, "10.00"), (1, 1, 7, dt.date(2026, 1, 5), 2, "10.00"), (2, 2, 8, dt.date(2026, 3, 1), 1, "3.00"),
    (3, None, None, None, None, None), (4, 99, 98, dt.date(2026, 1, 9), -1, "-4.00"), (5, -5, 7, dt.date(2026, 1, 31), 1, None), (5, -1, 7, None, 1, "0.50"),
]


def test_every_order_row_matches_one_member_of_each(spark, tmp_path):
    star = build(spark, str(tmp_path), ROWS)
    assert star.orders.count() == len(ROWS)
    for dimension, key in ((star.customers, "customer_key"), (star.products, "product_key"), (star.days, "day_key")):
        assert star.orders.join(dimension, key).count() == len(ROWS)
        assert dimension.count() == dimension.select(key).distinct().count()
        assert dimension.where("not is_known").count() == 1
    assert star.customers.count() == 4 and star.products.count() == 3 and star.days.count() == 57


def test_revenue_through_the_star(spark, tmp_path):
    january, march = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    found = {tuple(r) for r in revenue_by_month_country_category(build(spark, str(tmp_path), ROWS)).collect()}
    assert found == {
        (january, "FR", "Toys", 2, 5, Decimal("20.00")), (march, None, None, 1, 1, Decimal("3.00")), (None, None, None, 1, None, None),
        (january, None, None, 1, -1, Decimal("-4.00")), (None, None, "Toys", 1, 1, Decimal("0.50")),
    }


def test_without_orders(spark, tmp_path):
    star = build(spark, str(tmp_path), [], "star_test")
    assert revenue_by_month_country_category(star).count() == 0 and star.days.count() == 1
    assert spark.table("star_test.dim_customers").count() == 4
