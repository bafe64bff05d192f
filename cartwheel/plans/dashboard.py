"""Tables behind the sales dashboard: regions, products, churn segments, trend
and the cross-filter cube.

A "region" is the customer's ``country`` as stored (case and blanks matter; a
null country is its own group). Order rows of unknown customers are left out
of every customer-based figure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import month_label, month_start
from cartwheel.functions.money import round_div
from cartwheel.operators.spread import spread
from cartwheel.plans.reports import AsOf, customer_dimension
from cartwheel.schema import SUM_MONEY


def _customer_rows(customers: DataFrame, orders: DataFrame, customer_cols: Sequence[str]) -> DataFrame:
    """Order rows of known customers, with the listed customer columns attached.

    Customers are held and order rows pass by, so a customer with very many
    orders takes no memory.
    """
    return orders.where(F.col("customer_id").isNotNull()).join(
        customers.select("customer_id", *[c for c in customer_cols if c != "customer_id"]).hint("shuffle_hash"),
        "customer_id",
        "inner",
    )


def regional_performance(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, distinct orders, revenue, average order value and revenue share per country."""
    headcount = customers.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
    per_order = (
        spread(_customer_rows(customers, orders, ["country"]).select("country", "order_id", "total_amount"), orders.count(), "country", "order_id")
        .groupBy("country", "order_id")
        .agg(F.sum("total_amount").alias("spent"))
    )
    per_country = per_order.groupBy("country").agg(
        F.count("order_id").alias("orders"),
        F.sum("spent").cast(SUM_MONEY).alias("revenue"),
    )
    joined = headcount.join(
        per_country.withColumnRenamed("country", "_country"),
        headcount["country"].eqNullSafe(F.col("_country")),
        "left",
    ).drop("_country")
    # One row per country: a window over the whole (small) result is fine here.
    total = F.sum("revenue").over(Window.partitionBy())
    return joined.select(
        "country",
        "customers",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        "revenue",
        round_div(F.col("revenue"), F.col("orders")).cast(SUM_MONEY).alias("avg_order_value"),
        round_div(F.col("revenue") * F.lit(100), total).alias("revenue_share_pct"),
    )


def product_performance(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue per catalogue product; unsold shows zero."""
    per_order = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("spent"))
    )
    per_product = per_order.groupBy("product_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("spent").alias("revenue"),
    )
    return products.select("product_id", "product_name", "category").join(per_product, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
    )


def churn_segments(customers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct customers and revenue per mart churn status.

    Revenue is summed per customer first, so order rows are aggregated once
    and never joined row by row.
    """
    spend = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("spent"))
    )
    dim = customer_dimension(customers, orders, as_of).select("customer_id", "churn_status")
    return (
        dim.join(spend, "customer_id", "left")
        .groupBy("churn_status")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("spent").cast(SUM_MONEY).alias("revenue"),
        )
    )


def revenue_trend(customers: DataFrame, orders: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Monthly revenue and distinct orders of customers in ``countries`` (all if ``None``)."""
    known = customers.select("customer_id", "country")
    if countries is not None:
        known = known.where(F.col("country").isin(list(countries)))
    rows = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).join(
        known.select("customer_id").hint("shuffle_hash"), "customer_id", "left_semi"
    ).select(month_start(F.col("order_date")).alias("revenue_month"), "order_id", "total_amount")
    per_order = spread(rows, orders.count(), "revenue_month", "order_id").groupBy("revenue_month", "order_id").agg(
        F.sum("total_amount").alias("spent")
    )
    return (
        per_order.groupBy("revenue_month")
        .agg(F.sum("spent").cast(SUM_MONEY).alias("revenue"), F.count("order_id").alias("orders"))
        .select("revenue_month", month_label(F.col("revenue_month")).alias("month_year"), "revenue", "orders")
    )


def cross_filter_kpis(customers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Revenue and distinct orders for every (country, churn status) filter.

    ``grouping_level`` is 0 for pairs, 1 with all countries, 2 with all
    statuses and 3 for the grand total. An order id may occur under several
    pairs, so counts can't be added up. The mart rows of a pair are therefore
    reduced to bitmaps of their order ids, one per 32,768 consecutive numbers,
    and totals count the bits of the merged bitmaps.
    """
    pair = ["country", "churn_status"]
    dim = customer_dimension(customers, orders, as_of).select("customer_id", *pair, "order_rows")
    with_orders = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", "total_amount")
        .join(dim.where(F.col("order_rows") > 0).drop("order_rows"), "customer_id", "inner")
        .groupBy(*pair, F.bitmap_bucket_number("order_id").alias("block"))
        .agg(F.sum("total_amount").alias("spent"), F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("ids"))
    )
    without_orders = dim.where(F.col("order_rows") == 0).select(*pair).distinct()
    rows = with_orders.unionByName(without_orders, allowMissingColumns=True)
    filters = [[*some, "block"] for some in (pair, pair[:1], pair[1:], [])]
    merged = rows.groupingSets([[F.col(c) for c in some] for some in filters], *pair, "block").agg(
        (F.grouping("country") + F.grouping("churn_status") * 2).cast("int").alias("grouping_level"),
        F.sum("spent").alias("spent"),
        F.bitmap_count(F.bitmap_or_agg("ids")).alias("orders"),
    )
    return merged.groupBy(*pair, "grouping_level").agg(F.sum("spent").cast(SUM_MONEY).alias("revenue"), F.sum("orders").alias("orders"))
