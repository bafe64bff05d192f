"""Reports on how customers move and what they are worth, and revenue net of refunds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.calendar import as_date_column, month_start
from cartwheel.functions.money import round_div
from cartwheel.functions.status import CHURNED, churn_status
from cartwheel.plans.reports import AsOf
from cartwheel.schema import SUM_MONEY


def refund_adjusted_revenue(orders: DataFrame) -> DataFrame:
    """Sales, refunds and net revenue per month.

    Rows with a negative quantity are refunds of their absolute amount, rows
    with quantity 0 count in neither, and an unknown quantity is a sale.
    """
    amount, quantity = F.col("total_amount"), F.col("quantity")
    total = lambda counted, value: F.coalesce(F.sum(F.when(counted, value)), F.lit(0)).cast(SUM_MONEY)
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("revenue_month"))
        .agg(
            total(quantity.isNull() | (quantity > 0), amount).alias("sales_revenue"),
            total(quantity < 0, F.abs(amount)).alias("refund_amount"),
        )
        .withColumn("net_revenue", (F.col("sales_revenue") - F.col("refund_amount")).cast(SUM_MONEY))
    )


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Projected spend of every customer over the next 12 months.

    That is the orders of the 365 days before ``as_of`` times the mean value of
    all the customer's orders. Null without any amount on record.
    """
    day = as_date_column(as_of)
    recent = (F.col("order_date") >= F.date_sub(day, 365)) & (F.col("order_date") < day)
    per_order = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.sum("total_amount").alias("_spent"), F.max(F.coalesce(recent, F.lit(False)).cast("int")).alias("_recent"))
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("_recent")).otherwise(0)).alias("_recent"), F.sum("_spent").cast(SUM_MONEY).alias("_spent"), F.count("order_id").alias("_orders")
    )
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("_recent", F.lit(0)).cast("long").alias("orders_12m"),
            round_div(F.col("_spent"), F.col("_orders")).cast(SUM_MONEY).alias("mean_order_value"),
            round_div(F.col("_spent") * F.col("_recent").cast("decimal(10,0)"), F.col("_orders")).alias("projected_spend_12m"),
        )
    )


def churn_status_transitions(customers: DataFrame, orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers per month, status at the end of the month before, and status at its end.

    ``first`` and ``last`` are the first days of the months reported. A customer
    enters with a null ``previous_status`` in the month of registration. Order
    rows are reduced to one date per customer and month before they meet the
    customers, so no customer brings more dates than there are months.
    """
    opening = F.date_sub(F.lit(first), 1)
    dates = (
        orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.last_day(F.lit(last))))
        .groupBy("customer_id", F.greatest(month_start(F.col("order_date")), month_start(opening)).alias("_month"))
        .agg(F.max("order_date").alias("_date"))
        .groupBy("customer_id")
        .agg(F.collect_list("_date").alias("_dates"))
    )

    def status(day: Column) -> Column:
        latest = F.array_max(F.filter("_dates", lambda date: date <= day))
        return churn_status(F.datediff(day, latest), never_ordered=CHURNED)

    end, before = F.last_day("month"), F.date_sub("month", 1)
    return (
        customers.select("customer_id", "registration_date")
        .join(dates, "customer_id", "left")
        .withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))))
        .where(F.col("registration_date") <= end)
        .groupBy(
            "month",
            F.when(F.col("registration_date") <= before, status(before)).alias("previous_status"),
            status(end).alias("status"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )
