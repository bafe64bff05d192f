"""How customers come, stay, fall silent and return, month by month and day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import as_date_column, month_start
from cartwheel.plans.insights import utc_day
from cartwheel.plans.reports import AsOf
from cartwheel.schema import SUM_MONEY


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """What changed each month's revenue against the month before that has orders.

    Customers are ``new``, ``returned``, ``lost``, ``grown``, ``shrunk`` or
    ``unchanged``; a month's changes add up to its change in revenue. All
    customers of the first month are new. Rows without a customer count as one
    customer. A customer has one row per month before any window sees it.
    """
    spent = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    )
    listed, own = Window.orderBy("month"), Window.partitionBy("customer_id").orderBy("month")
    months = spent.select("month").distinct().select("month", F.lag("month").over(listed).alias("before"), F.lead("month").over(listed).alias("after"))
    rows = spent.select(
        "*", F.lag("month").over(own).alias("last_month"), F.lag("revenue").over(own).alias("last_revenue"), F.lead("month").over(own).alias("next_month")
    ).join(months, "month")
    change = F.col("revenue") - F.col("last_revenue")
    stayed = F.when(change > 0, "grown").when(change < 0, "shrunk").otherwise("unchanged")
    both = F.col("last_month") == F.col("before")
    arrival = F.struct(
        F.col("month").alias("revenue_month"),
        F.when(F.col("last_month").isNull(), "new").when(both, stayed).otherwise("returned").alias("movement"),
        F.when(both, change).otherwise(F.col("revenue")).alias("change"),
    )
    stays = F.coalesce(F.col("next_month") == F.col("after"), F.lit(False))
    loss = F.struct(F.col("after").alias("revenue_month"), F.lit("lost").alias("movement"), (-F.col("revenue")).alias("change"))
    moves = F.when(F.col("after").isNull() | stays, F.array(arrival)).otherwise(F.array(arrival, loss))
    return (
        rows.select(F.inline(moves))
        .groupBy("revenue_month", "movement")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("change").cast(SUM_MONEY).alias("revenue_change"))
    )


def silence_return_curve(customers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """How many silences ended after each number of days, and the share estimated to last longer.

    A silence runs from one order day of a customer to the next; the last one
    is still open at ``as_of`` and counts until then (a Kaplan-Meier estimate).
    The running figures cover one row per length in days.
    """
    day = as_date_column(as_of)
    days = orders.where(F.col("order_date") <= day).select("customer_id", "order_date").distinct().join(customers.select("customer_id"), "customer_id", "left_semi")
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    lengths = (
        days.select("order_date", following.alias("ended"))
        .groupBy(F.datediff(F.coalesce("ended", day), "order_date").alias("silent_days"))
        .agg(F.count(F.lit(1)).alias("lasted"), F.count("ended").alias("returned"))
    )
    longer = Window.orderBy(F.desc("silent_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("silent_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("silences", F.sum("lasted").over(longer))
        .withColumn("still_silent", F.product(1 - F.col("returned") / F.col("silences")).over(shorter))
        .where(F.col("returned") > 0)
        .select("silent_days", "silences", "returned", "still_silent")
    )


def churn_training_set(customers: DataFrame, orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Features of every customer as known on the first of each month, and whether they order within 90 days.

    ``first`` and ``last`` are the first and last snapshot. An order row counts
    for a snapshot only if it is dated before it and had arrived by then. Rows
    are reduced to what they add to a customer's snapshot, so the running
    totals see at most one row per customer and snapshot.
    """
    start, end, date = F.lit(first), F.lit(last), F.col("order_date")

    def next_month(day: Column) -> Column:
        return F.add_months(month_start(day), 1)

    def snapshots(rows: DataFrame, low: Column, high: Column) -> DataFrame:
        low, high = F.greatest(low, start), F.least(high, end)
        return rows.where(low <= high).withColumn("snapshot_date", F.explode(F.sequence(low, high, F.expr("INTERVAL 1 MONTH"))))

    rows = orders.where(F.col("customer_id").isNotNull() & date.isNotNull()).select(
        "customer_id", "order_id", "order_date", "total_amount", F.greatest(next_month(F.greatest(date, utc_day("created_at"))), start).alias("known")
    )
    key = ["customer_id", "snapshot_date"]
    known = rows.where(F.col("known") <= end).withColumnRenamed("known", "snapshot_date")
    added = known.groupBy(*key).agg(F.sum("total_amount").alias("spent"), F.max("order_date").alias("latest"))
    counted = known.groupBy("customer_id", "order_id").agg(F.min("snapshot_date").alias("snapshot_date")).groupBy(*key).agg(F.count("order_id").alias("orders"))
    recent = snapshots(rows, F.col("known"), month_start(F.date_add(date, 90))).select(*key, "order_id").distinct().groupBy(*key).agg(F.count("order_id").alias("recent"))
    later = snapshots(rows, next_month(F.date_sub(date, 90)), month_start(date)).select(*key).distinct().withColumn("ordered", F.lit(True))
    facts = added
    for part in (counted, recent, later):
        facts = facts.unionByName(part, allowMissingColumns=True)
    facts = facts.groupBy(*key).agg(*(F.max(name).alias(name) for name in ("spent", "latest", "orders", "recent", "ordered")))
    so_far = Window.partitionBy("customer_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        customers.select("customer_id", "registration_date", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date"))
        .join(facts, key, "left")
        .select(
            "snapshot_date",
            "customer_id",
            F.datediff("snapshot_date", "registration_date").alias("tenure_days"),
            F.datediff("snapshot_date", F.max("latest").over(so_far)).alias("days_since_last_order"),
            F.coalesce("recent", F.lit(0)).alias("orders_90d"),
            F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("total_orders"),
            F.sum("spent").over(so_far).cast(SUM_MONEY).alias("total_spent"),
            F.coalesce("ordered", F.lit(False)).alias("ordered_next_90d"),
        )
        .where(F.col("tenure_days") > 0)
    )
