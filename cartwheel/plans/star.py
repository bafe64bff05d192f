"""The star schema behind the dashboard: three dimensions and an order fact.

A BI tool joins the fact to its dimensions with inner joins, so every order row
must find exactly one member of each. Orders that name no customer, product or
day, or one that doesn't exist, point to the dimension's unknown member and stay
in every total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.calendar import month_label, month_start
from cartwheel.operators.versions import current_versions
from cartwheel.schema import SUM_MONEY
from cartwheel.sources.catalog import switch_tables, write_files

UNKNOWN_DAY = 0


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its dimensions."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    days: DataFrame


def _dimension(table: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Every member of `table` once, and an unknown one, under a key that no member has."""
    members = current_versions(table.where(F.col(key).isNotNull()), key, ["created_at"]).withColumn(surrogate, F.col(key))
    unknown = members.agg((F.least(F.coalesce(F.min(key), F.lit(0)), F.lit(0)) - 1).alias(surrogate))
    known = F.lit(True).alias("is_known")
    return members.select(surrogate, known, *table.columns).unionByName(unknown.withColumn("is_known", F.lit(False)), allowMissingColumns=True)


def _day_key(day: Column) -> Column:
    """A day as a number like 20260701; a missing day is the unknown one."""
    return F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN_DAY))


def day_dimension(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, and the unknown one."""
    span = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    unknown = orders.sparkSession.createDataFrame([(None,)], "day date")
    return days.unionByName(unknown).select(
        _day_key(F.col("day")).alias("day_key"), F.col("day").isNotNull().alias("is_known"), "day", month_start(F.col("day")).alias("month"),
        month_label(F.col("day")).alias("month_year"), F.quarter("day").alias("quarter"), F.year("day").alias("year"), F.dayofweek("day").alias("weekday"),
    )


def _keyed(orders: DataFrame, dimension: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Orders with the key of their member of a dimension."""
    unknown = dimension.where("not is_known").first()[surrogate]
    known = dimension.where("is_known").select(key, surrogate)
    return orders.join(known, key, "left").withColumn(surrogate, F.coalesce(surrogate, F.lit(unknown)))


def build_star_schema(
    spark: SparkSession, customers: DataFrame, products: DataFrame, orders: DataFrame, out_dir: str, files: int, database: str | None = None
) -> StarSchema:
    """Write the star schema to new folders under ``out_dir`` and read it back.

    The fact has one row per order row, repeated ones included, in about
    ``files`` files by day and customer, so that reports on a period or a
    customer skip most of them. Ids stay in the fact as delivered, also where
    they are unknown. ``database`` names where the tables dim_customers,
    dim_products, dim_days and fact_orders are registered once all are written.
    """
    locations = {name: f"{out_dir}/{name}" for name in ("dim_customers", "dim_products", "dim_days", "fact_orders")}
    write_files(_dimension(customers, "customer_id", "customer_key"), locations["dim_customers"])
    write_files(_dimension(products, "product_id", "product_key"), locations["dim_products"])
    write_files(day_dimension(orders).coalesce(1), locations["dim_days"])
    dim_customers, dim_products, dim_days = (spark.read.parquet(locations[name]) for name in ("dim_customers", "dim_products", "dim_days"))
    fact = _keyed(_keyed(orders, dim_products, "product_id", "product_key"), dim_customers, "customer_id", "customer_key")
    fact = fact.select(
        "order_id", "customer_key", "product_key", _day_key(F.col("order_date")).alias("day_key"), "quantity", "total_amount", "created_at", "customer_id", "product_id"
    )
    write_files(fact.repartitionByRange(files, "day_key", "customer_key", "order_id").sortWithinPartitions("day_key", "customer_key"), locations["fact_orders"])
    if database:
        switch_tables(spark, {f"{database}.{name}": location for name, location in locations.items()})
    return StarSchema(spark.read.parquet(locations["fact_orders"]), dim_customers, dim_products, dim_days)


def revenue_by_month_country_category(star: StarSchema) -> DataFrame:
    """Orders, units and revenue per month, country and category, over all order rows.

    Null stands for what is unknown. Rows are first reduced to one per order id
    within a group, so that distinct orders need no second pass.
    """
    rows = (
        star.orders.join(star.days.select("day_key", F.col("month").alias("revenue_month")), "day_key")
        .join(star.products.select("product_key", "category"), "product_key")
        .join(star.customers.select("customer_key", "country"), "customer_key")
    )
    group = ["revenue_month", "country", "category"]
    per_order = rows.groupBy(*group, "order_id").agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"))
    return per_order.groupBy(*group).agg(
        F.count("order_id").alias("orders"), F.sum("units").cast("long").alias("units"), F.sum("revenue").cast(SUM_MONEY).alias("revenue")
    )
