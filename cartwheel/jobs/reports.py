"""Jobs for the core reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.status import CHURNED, churn_status
from cartwheel.jobs import report_day
from cartwheel.jobs.maintenance import extract_database, shop_database
from cartwheel.operators.lineage import stored
from cartwheel.plans import maintenance, reports
from cartwheel.session import new_run_dir
from cartwheel.sources.catalog import register_extracts, shop_table, switch_tables, write_files
from cartwheel.sources.extracts import read_extract, read_shop

MART_VIEW = "vw_customer_order_mart"


def revenue_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline revenue figures over all order rows."""
    return reports.revenue_kpis(read_shop(spark, tables_dir).orders)


def customer_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency and churn status of every customer."""
    shop = read_shop(spark, tables_dir)
    return reports.customer_churn(shop.customers, shop.orders, report_day(spark))


def customer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, spend and per-row mean of every customer."""
    shop = read_shop(spark, tables_dir)
    return reports.customer_spending(shop.customers, shop.orders)


def customer_spend_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense spending rank of every customer."""
    shop = read_shop(spark, tables_dir)
    return reports.customer_spend_ranking(shop.customers, shop.orders)


def top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the top 5% by dense spending rank."""
    shop = read_shop(spark, tables_dir)
    return reports.top_spenders(shop.customers, shop.orders)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month with orders."""
    return reports.monthly_revenue(read_shop(spark, tables_dir).orders)


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return reports.mom_growth(read_shop(spark, tables_dir).orders)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each shop table."""
    shop = read_shop(spark, tables_dir)
    return reports.table_row_counts(shop.customers, shop.products, shop.orders)


def first_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest order rows with the buyer's name."""
    shop = read_shop(spark, tables_dir)
    return reports.first_orders(shop.orders, shop.customers)


def customer_last_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest order date of every customer."""
    shop = read_shop(spark, tables_dir)
    return reports.customer_last_order(shop.customers, shop.orders)


def customer_order_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer-by-order mart, published as a catalog view and read back.

    The extracts are registered as tables of their own database and the view is
    SQL over them, so it is computed afresh at every read, for the day in the
    database's table ``report_day``.
    """
    database = extract_database(spark)
    register_extracts(spark, tables_dir, database)
    location = f"{new_run_dir(spark, 'report_day')}/day"
    write_files(spark.createDataFrame([(report_day(spark),)], "day date"), location)
    switch_tables(spark, {f"{database}.report_day": location})
    return reports.publish_mart_view(
        spark, f"{database}.{MART_VIEW}", f"{database}.customers", f"{database}.orders", f"{database}.report_day"
    )


def refresh_clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run: loads the clean tables, applies delete requests and publishes the reports from them.

    Headline figures, churn, top spenders and monthly growth become tables
    ``report_<name>`` of the shop database, and the mart a view that follows
    the day it is read. Returns orders, spend and churn status per clean customer.
    """
    database, run, day = shop_database(spark), new_run_dir(spark, "refresh"), report_day(spark)
    tables = {table: f"{database}.{table}" for table in ("customers", "orders")}
    maintenance.load_shop_tables(spark, read_shop(spark, tables_dir), database, f"{run}/load")
    loaded = {table: spark.read.parquet(f"{run}/load/{table}") for table in tables}
    requests = read_extract(spark, tables_dir, "delete_requests")
    maintenance.cascade_delete_customers(spark, requests, loaded["customers"], loaded["orders"], f"{run}/kept", tables)
    customers, orders = (shop_table(spark, name) for name in tables.values())
    totals = stored(reports.customer_order_totals(orders))
    published = {
        "revenue_kpis": reports.revenue_kpis(orders),
        "customer_churn": reports.customer_churn(customers, orders, day),
        "top_spenders": reports.top_spenders(customers, orders, totals=totals),
        "mom_growth": reports.mom_growth(orders),
    }
    for name, report in published.items():
        write_files(report, f"{run}/reports/{name}")
    switch_tables(spark, {f"{database}.report_{name}": f"{run}/reports/{name}" for name in published})
    reports.publish_mart_view(spark, f"{database}.{MART_VIEW}", tables["customers"], tables["orders"])
    status = churn_status(F.datediff(F.lit(day), "last_order_date"), never_ordered=CHURNED)
    return (
        customers.select("customer_id")
        .join(totals, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
            "total_spent",
            "last_order_date",
            status.alias("churn_status"),
        )
    )
