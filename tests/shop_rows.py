"""Small shop tables built in the tests, under the raw extract schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from cartwheel.sources import seed

D = dt.date.fromisoformat


def customers(spark: SparkSession, rows) -> DataFrame:
    """Rows as (customer_id, name, email, country, registration_date)."""
    return spark.createDataFrame([(*r, None) for r in rows], RAW_CUSTOMERS)


def products(spark: SparkSession, rows) -> DataFrame:
    """Rows as (product_id, name, category, price, stock)."""
    return spark.createDataFrame([(*r, None) for r in rows], RAW_PRODUCTS)


def orders(spark: SparkSession, rows) -> DataFrame:
    """Rows as (order_id, customer_id, product_id, order_date, quantity, total_amount[, created_at])."""
    full = [r if len(r) == 7 else (*r, None) for r in rows]
    return spark.createDataFrame(full, RAW_ORDERS)


def seed_tables(spark: SparkSession):
    """The literal seed rows as raw-schema customers, products and orders."""
    c = seed.seed_customers(spark)
    p = seed.seed_products(spark)
    o = seed.seed_orders(spark, p)
    cust = customers(spark, [tuple(r) for r in c.orderBy("customer_id").collect()])
    prod = products(spark, [tuple(r) for r in p.orderBy("product_id").collect()])
    ords = orders(
        spark,
        [
            (r.order_id, r.customer_id, r.product_id, r.order_date, r.quantity, Decimal(r.total_amount))
            for r in o.orderBy("order_id").collect()
        ],
    )
    return cust, prod, ords
