"""Jobs for the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs import report_day
from cartwheel.plans import dashboard
from cartwheel.sources.extracts import read_shop


def regional_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, orders, revenue, order value and revenue share per country."""
    shop = read_shop(spark, tables_dir)
    return dashboard.regional_performance(shop.customers, shop.orders)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per catalogue product."""
    shop = read_shop(spark, tables_dir)
    return dashboard.product_performance(shop.products, shop.orders)


def churn_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per churn status."""
    shop = read_shop(spark, tables_dir)
    return dashboard.churn_segments(shop.customers, shop.orders, report_day(spark))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and orders over all customers."""
    shop = read_shop(spark, tables_dir)
    return dashboard.revenue_trend(shop.customers, shop.orders)


def cross_filter_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders for every country and churn-status filter."""
    shop = read_shop(spark, tables_dir)
    return dashboard.cross_filter_kpis(shop.customers, shop.orders, report_day(spark))
