"""Jobs that run the streaming queries over a folder of extracts.

Each job streams the extract files of the folder into ``work_dir``
(checkpoints, state and output tables), processes everything available, and
returns the resulting table. Run again with the same work folder, a query
resumes from its checkpoint; without one, it starts in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs import report_day
from cartwheel.session import new_run_dir
from cartwheel.sources.extracts import read_extract
from cartwheel.streaming import orders, signups


def stream_order_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Appends the order stream to the orders table exactly once."""
    return orders.ingest_orders(spark, tables_dir, work_dir or new_run_dir(spark, "stream_ingest"))


def stream_order_dedupe(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Drops re-delivered rows from the order stream."""
    return orders.dedupe_orders(spark, tables_dir, work_dir or new_run_dir(spark, "stream_dedupe"))


def stream_revenue_kpis(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running headline figures over the order stream."""
    return orders.revenue_kpis(spark, tables_dir, work_dir or new_run_dir(spark, "stream_kpis"))


def stream_daily_revenue_late_split(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily on-time revenue, with late rows routed aside."""
    return orders.daily_revenue_late_split(spark, tables_dir, work_dir or new_run_dir(spark, "stream_daily"))


def stream_customer_last_order(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each customer's latest order date from the order stream."""
    return orders.customer_last_order(spark, tables_dir, work_dir or new_run_dir(spark, "stream_last_order"))


def stream_customer_status(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every buyer's churn status from the order stream."""
    return orders.customer_status(spark, tables_dir, work_dir or new_run_dir(spark, "stream_status"), report_day(spark))


def stream_order_validation(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming order validation against the customer and product tables."""
    return orders.validate_order_stream(
        spark,
        tables_dir,
        work_dir or new_run_dir(spark, "stream_validation"),
        read_extract(spark, tables_dir, "shop_customers"),
        read_extract(spark, tables_dir, "shop_products"),
    )


def stream_country_month_revenue(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running revenue and orders per country and month from the order stream."""
    return orders.country_month_revenue(
        spark, tables_dir, work_dir or new_run_dir(spark, "stream_country_month"), read_extract(spark, tables_dir, "shop_customers")
    )


def stream_signup_intake(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Signup lines processed as a stream into the customer table."""
    return signups.signup_intake(
        spark, tables_dir, work_dir or new_run_dir(spark, "stream_signups"), read_extract(spark, tables_dir, "shop_customers")
    )
