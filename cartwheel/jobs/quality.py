"""Jobs for the data-quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import quality
from cartwheel.sources.extracts import read_shop


def check_row_counts(spark: SparkSession, tables_dir: str, expected: Mapping[str, int]) -> DataFrame:
    """Compares table sizes with ``expected``; fails the run on any mismatch."""
    shop = read_shop(spark, tables_dir)
    return quality.check_row_counts(shop.customers, shop.products, shop.orders, expected, fail=True)


def check_order_chronology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows dated before registration."""
    shop = read_shop(spark, tables_dir)
    return quality.check_order_chronology(shop.orders, shop.customers)


def check_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose amount is not quantity times price."""
    shop = read_shop(spark, tables_dir)
    return quality.check_order_totals(shop.orders, shop.products)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated primary keys."""
    shop = read_shop(spark, tables_dir)
    return quality.check_primary_keys(shop.customers, shop.products, shop.orders)


def check_email_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails that collide ignoring case and accents."""
    return quality.check_email_unique(read_shop(spark, tables_dir).customers)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of required columns."""
    shop = read_shop(spark, tables_dir)
    return quality.check_not_null(shop.customers, shop.products, shop.orders)


def check_column_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text over its declared length and money out of range."""
    shop = read_shop(spark, tables_dir)
    return quality.check_column_limits(shop.customers, shop.products, shop.orders)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows naming missing customers or products."""
    shop = read_shop(spark, tables_dir)
    return quality.check_foreign_keys(shop.orders, shop.customers, shop.products)
