"""Jobs for the further analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs import report_day
from cartwheel.plans import baskets, insights, lifecycle, movements, order_audit
from cartwheel.sources.extracts import read_shop


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, units and revenue per product category."""
    shop = read_shop(spark, tables_dir)
    return insights.category_performance(shop.products, shop.orders)


def stock_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of stock left per product."""
    shop = read_shop(spark, tables_dir)
    return insights.stock_coverage(shop.products, shop.orders, report_day(spark))


def purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between a customer's order days."""
    return insights.purchase_intervals(read_shop(spark, tables_dir).orders)


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-selling products per country."""
    shop = read_shop(spark, tables_dir)
    return insights.top_products_per_country(shop.customers, shop.orders)


def daily_revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with a seven-day moving average."""
    return insights.daily_revenue_moving_average(read_shop(spark, tables_dir).orders)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per customer."""
    shop = read_shop(spark, tables_dir)
    return insights.customer_360(shop.customers, shop.orders, shop.products, report_day(spark))


def first_purchase_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from registration to first order per registration month."""
    shop = read_shop(spark, tables_dir)
    return insights.first_purchase_lag(shop.customers, shop.orders)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays per order month."""
    return insights.late_arrivals_report(read_shop(spark, tables_dir).orders)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of returning buyers per month."""
    return insights.repeat_purchase_rate(read_shop(spark, tables_dir).orders)


def price_drift_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows charged another unit price than the list price, per product."""
    shop = read_shop(spark, tables_dir)
    return insights.price_drift_by_product(shop.products, shop.orders)


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share of the largest customers."""
    return insights.revenue_concentration(read_shop(spark, tables_dir).orders)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention by registration-month cohort."""
    shop = read_shop(spark, tables_dir)
    return insights.cohort_retention(shop.customers, shop.orders)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered order rows and revenue by month and by why they do or don't count."""
    shop = read_shop(spark, tables_dir)
    return order_audit.revenue_reconciliation(shop.orders, shop.customers, shop.products)


def basket_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought by one customer within a month."""
    return baskets.basket_affinity(read_shop(spark, tables_dir).orders)


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue change by new, returned, lost, growing and shrinking customers."""
    return movements.revenue_bridge(read_shop(spark, tables_dir).orders)


def silence_return_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely silent customers are to order again after each number of days."""
    shop = read_shop(spark, tables_dir)
    return movements.silence_return_curve(shop.customers, shop.orders, report_day(spark))


def churn_training_set(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2022, 2, 1), last: dt.date = dt.date(2026, 4, 1)
) -> DataFrame:
    """Monthly customer features as known at the time, with the outcome of the next 90 days."""
    shop = read_shop(spark, tables_dir)
    return movements.churn_training_set(shop.customers, shop.orders, first, last)


def refund_adjusted_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue net of refunds."""
    return lifecycle.refund_adjusted_revenue(read_shop(spark, tables_dir).orders)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected 12-month spend of every customer."""
    shop = read_shop(spark, tables_dir)
    return lifecycle.customer_lifetime_value(shop.customers, shop.orders, report_day(spark))


def churn_status_transitions(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2026, 6, 1)
) -> DataFrame:
    """Monthly movement of customers between churn statuses, from month ``first`` to month ``last``."""
    shop = read_shop(spark, tables_dir)
    return lifecycle.churn_status_transitions(shop.customers, shop.orders, first, last)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of every buyer."""
    shop = read_shop(spark, tables_dir)
    return insights.rfm_scores(shop.customers, shop.orders, report_day(spark))
