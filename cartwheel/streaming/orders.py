"""The order feed as Structured Streaming queries.

Every query reads order files from a folder as they arrive, keeps its
progress and state under ``work_dir`` (checkpoints survive a stop and
restart), and writes results so that a re-run batch neither loses nor doubles
rows (see ``cartwheel.streaming.sinks``). Each function runs its queries until
all available input is processed and returns the resulting table.

State is kept per key (order id, customer, day, country and month); for very
large key spaces the cluster should use the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.calendar import month_start
from cartwheel.functions.money import round_div
from cartwheel.functions.status import ACTIVE, churn_status
from cartwheel.schema import MONEY_LIMIT, ORDER_COLUMNS, RAW_ORDERS, SUM_MONEY
from cartwheel.streaming.sinks import (
    batch_writer,
    file_stream,
    latest_batch,
    latest_per_key,
    read_batches,
    run_until_caught_up,
)

ORDERS_STEM = "shop_orders"
_DAY_SECONDS = 86_400


def order_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Order files of ``source_dir`` as a stream under the declared order schema."""
    return file_stream(spark, source_dir, ORDERS_STEM, RAW_ORDERS, max_files)


def ingest_orders(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Appends arriving order rows to the orders table exactly once.

    The file sink's commit log makes the table hold each input row once per
    occurrence, whatever stops and restarts happen in between.
    """
    table = f"{work_dir}/orders"
    run_until_caught_up(
        order_stream(spark, source_dir, max_files)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{work_dir}/_checkpoints/ingest")
        .outputMode("append")
    )
    return spark.read.schema(RAW_ORDERS).parquet(table)


def dedupe_orders(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Appends each distinct order row once, dropping re-deliveries, keeping corrections.

    Rows are compared on all seven columns, null equal to null. The set of
    rows seen lives in the state store, so copies any distance apart are found.
    """
    table = f"{work_dir}/orders_distinct"
    run_until_caught_up(
        order_stream(spark, source_dir, max_files)
        .dropDuplicates(ORDER_COLUMNS)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{work_dir}/_checkpoints/dedupe")
        .outputMode("append")
    )
    return spark.read.schema(RAW_ORDERS).parquet(table)


_KPIS = T.StructType(
    [
        T.StructField("total_orders", T.LongType(), True),
        T.StructField("total_revenue", SUM_MONEY, True),
        T.StructField("average_order_value_aov", SUM_MONEY, True),
        T.StructField("avg_amount_per_row", SUM_MONEY, True),
    ]
)


def revenue_kpis(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Running distinct orders, revenue and both averages over the order stream.

    Every batch writes all four figures to ``work_dir/kpis``. The state holds
    one row per 32,768 consecutive order ids: their revenue and a bitmap of
    the ids seen, so distinct orders are exact at one bit each.
    """

    def write_figures(blocks: DataFrame, batch_id: int) -> None:
        totals = blocks.agg(
            F.coalesce(F.sum(F.bitmap_count("ids")), F.lit(0)).alias("total_orders"),
            F.sum("spent").cast(SUM_MONEY).alias("total_revenue"),
            F.sum("amounts").alias("amounts"),
        )
        figures = totals.select(
            "total_orders",
            "total_revenue",
            round_div(F.col("total_revenue"), F.col("total_orders")).cast(SUM_MONEY).alias("average_order_value_aov"),
            round_div(F.col("total_revenue"), F.col("amounts")).cast(SUM_MONEY).alias("avg_amount_per_row"),
        )
        batch_writer(f"{work_dir}/kpis")(figures, batch_id)

    run_until_caught_up(
        order_stream(spark, source_dir, max_files)
        .groupBy(F.bitmap_bucket_number("order_id").alias("block"))
        .agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("ids"),
            F.sum("total_amount").alias("spent"),
            F.count("total_amount").alias("amounts"),
        )
        .writeStream.outputMode("complete")
        .foreachBatch(write_figures)
        .option("checkpointLocation", f"{work_dir}/_checkpoints/kpis")
    )
    latest = latest_batch(spark, f"{work_dir}/kpis", _KPIS)
    orders, *others = (F.max(name).alias(name) for name in _KPIS.names)  # one row also before the first batch
    return latest.agg(F.coalesce(orders, F.lit(0)).alias("total_orders"), *others)


_DAILY = T.StructType(
    [
        T.StructField("order_date", T.DateType(), True),
        T.StructField("revenue", SUM_MONEY, True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("final", T.BooleanType(), True),
        T.StructField("arrival_high", T.TimestampType(), True),
    ]
)


def daily_revenue_late_split(
    spark: SparkSession, source_dir: str, work_dir: str, late_hours: int = 168, max_files: int | None = None
) -> DataFrame:
    """Daily revenue of on-time rows, with late rows and rejects split off.

    A row is late when it arrives more than ``late_hours`` after the start of
    its order day (UTC); rows without an order day or arrival time are
    rejected. Each batch writes its late and rejected rows unchanged to their
    own tables and a new snapshot of the small daily table: the previous
    snapshot plus the batch's on-time rows. A day is marked final once rows
    have arrived later than its on-time window, so no on-time row can follow.
    """
    daily_dir = f"{work_dir}/daily"
    day_start = F.unix_date("order_date").cast("long") * _DAY_SECONDS
    arrival = F.unix_micros("created_at")
    status = (
        F.when(F.col("order_date").isNull() | F.col("created_at").isNull(), "rejected")
        .when(arrival > (day_start + late_hours * 3600) * 1_000_000, "late")
        .otherwise("on_time")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_split", status).persist()
        rows.where(F.col("_split") == "rejected").drop("_split").write.mode("overwrite").parquet(
            f"{work_dir}/quarantine/micro_batch={batch_id}"
        )
        rows.where(F.col("_split") == "late").drop("_split").write.mode("overwrite").parquet(
            f"{work_dir}/late/micro_batch={batch_id}"
        )
        previous = read_batches(spark, daily_dir, _DAILY).where(F.col("micro_batch") < batch_id)
        last = previous.agg(F.max("micro_batch")).first()[0]
        before = previous.where(F.col("micro_batch") == F.lit(last)).drop("micro_batch", "final")
        delta = (
            rows.where(F.col("_split") == "on_time")
            .groupBy("order_date")
            .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("rows"))
        )
        seen = rows.agg(F.max("created_at")).first()[0]
        high_before = before.agg(F.max("arrival_high")).first()[0]
        high = max([t for t in (seen, high_before) if t is not None], default=None)
        merged = (
            before.select("order_date", "revenue", "rows")
            .unionByName(delta)
            .groupBy("order_date")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.sum("rows").cast("long").alias("rows"))
        )
        closes = F.timestamp_seconds(F.unix_date("order_date").cast("long") * _DAY_SECONDS + late_hours * 3600)
        snapshot = merged.select(
            "order_date",
            "revenue",
            "rows",
            (F.lit(high).cast("timestamp") > closes).alias("final") if high is not None else F.lit(False).alias("final"),
            F.lit(high).cast("timestamp").alias("arrival_high"),
        )
        snapshot.coalesce(1).write.mode("overwrite").parquet(f"{daily_dir}/micro_batch={batch_id}")
        rows.unpersist()

    run_until_caught_up(
        order_stream(spark, source_dir, max_files)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/_checkpoints/daily")
    )
    return latest_batch(spark, daily_dir, _DAILY).select("order_date", "revenue", "rows")


_LAST_ORDER = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("last_order_date", T.DateType(), True),
        T.StructField("order_rows", T.LongType(), True),
    ]
)


def _last_order_updates(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    name: str,
    max_files: int | None,
) -> str:
    """Runs the per-customer latest-date aggregation; returns its upsert log folder."""
    folder = f"{work_dir}/{name}"
    run_until_caught_up(
        order_stream(spark, source_dir, max_files)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("order_rows"))
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(folder))
        .option("checkpointLocation", f"{work_dir}/_checkpoints/{name}")
    )
    return folder


def customer_last_order(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Each customer's latest order date and row count, upserted as rows stream in.

    The running ``max`` never moves back when late rows carry older dates.
    """
    folder = _last_order_updates(spark, source_dir, work_dir, "customer_last_order", max_files)
    return latest_per_key(spark, folder, _LAST_ORDER, ["customer_id"]).where(F.col("last_order_date").isNotNull())


def customer_status(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    as_of: dt.date,
    max_files: int | None = None,
) -> DataFrame:
    """Every buyer's churn status as of ``as_of``, upserted as the order stream changes it.

    Each batch writes the customers whose latest order moved. Recency and
    status follow from that date when the table is read, since they change
    with the day even for customers without new orders.
    """
    folder = _last_order_updates(spark, source_dir, work_dir, "customer_status", max_files)
    days = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return (
        latest_per_key(spark, folder, _LAST_ORDER, ["customer_id"])
        .where(F.col("last_order_date").isNotNull())
        .select(
            "customer_id",
            "last_order_date",
            days.alias("days_since_last_order"),
            churn_status(days, never_ordered=ACTIVE).alias("customer_status"),
        )
    )


VALIDATION_REASONS = [
    "null_field",
    "unknown_customer",
    "unknown_product",
    "before_registration",
    "bad_quantity",
    "amount_out_of_range",
]


def validate_order_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    customers: DataFrame,
    products: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Checks streaming order rows against the customer and product tables.

    Good rows are appended to the orders table, failing rows to a quarantine
    with the first failing reason. Returns the row count per reason.
    """
    known_c = customers.select("customer_id", F.col("registration_date").alias("_registered"), F.lit(True).alias("_kc"))
    known_p = products.select("product_id", F.lit(True).alias("_kp")).distinct()
    nulls = F.col("customer_id").isNull()
    for c in ("product_id", "order_date", "quantity", "total_amount"):
        nulls = nulls | F.col(c).isNull()
    reason = (
        F.when(nulls, "null_field")
        .when(F.col("_kc").isNull(), "unknown_customer")
        .when(F.col("_kp").isNull(), "unknown_product")
        .when(F.col("order_date") < F.col("_registered"), "before_registration")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when(F.abs(F.col("total_amount")) >= MONEY_LIMIT, "amount_out_of_range")
        .otherwise("ok")
    )
    checked = (
        order_stream(spark, source_dir, max_files)
        .join(known_c, "customer_id", "left")
        .join(known_p, "product_id", "left")
        .withColumn("reason", reason)
        .select(*ORDER_COLUMNS, "reason")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        rows.where(F.col("reason") == "ok").drop("reason").write.mode("overwrite").parquet(
            f"{work_dir}/orders/micro_batch={batch_id}"
        )
        rows.where(F.col("reason") != "ok").write.mode("overwrite").parquet(f"{work_dir}/quarantine/micro_batch={batch_id}")
        rows.unpersist()

    run_until_caught_up(
        checked.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/_checkpoints/validation")
    )
    good = read_batches(spark, f"{work_dir}/orders", RAW_ORDERS).select(F.lit("ok").alias("reason"))
    bad = read_batches(
        spark, f"{work_dir}/quarantine", T.StructType([*RAW_ORDERS.fields, T.StructField("reason", T.StringType())])
    ).select("reason")
    return good.unionByName(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


_COUNTRY_MONTH_REVENUE = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("revenue_month", T.DateType(), True),
        T.StructField("revenue", SUM_MONEY, True),
    ]
)
_COUNTRY_MONTH_ORDERS = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("revenue_month", T.DateType(), True),
        T.StructField("orders", T.LongType(), True),
    ]
)


def country_month_revenue(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    customers: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Running revenue and distinct orders per customer country and month.

    The stream is joined to the static customer table. One query keeps the
    revenue sums, a second the distinct (country, month, order) triples and
    their counts; both upsert changed groups after every batch.
    """
    keyed = (
        order_stream(spark, source_dir, max_files)
        .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .join(customers.select("customer_id", "country"), "customer_id", "inner")
        .withColumn("revenue_month", month_start(F.col("order_date")))
    )
    run_until_caught_up(
        keyed.groupBy("country", "revenue_month")
        .agg(F.sum("total_amount").cast(SUM_MONEY).alias("revenue"))
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{work_dir}/revenue"))
        .option("checkpointLocation", f"{work_dir}/_checkpoints/country_month_revenue")
    )
    run_until_caught_up(
        keyed.where(F.col("order_id").isNotNull())
        .dropDuplicates(["country", "revenue_month", "order_id"])
        .groupBy("country", "revenue_month")
        .agg(F.count(F.lit(1)).alias("orders"))
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{work_dir}/orders"))
        .option("checkpointLocation", f"{work_dir}/_checkpoints/country_month_orders")
    )
    keys = ["country", "revenue_month"]
    revenue = latest_per_key(spark, f"{work_dir}/revenue", _COUNTRY_MONTH_REVENUE, keys)
    orders = latest_per_key(spark, f"{work_dir}/orders", _COUNTRY_MONTH_ORDERS, keys).withColumnRenamed(
        "country", "_country"
    ).withColumnRenamed("revenue_month", "_month")
    joined = revenue.join(
        orders,
        revenue["country"].eqNullSafe(orders["_country"]) & (revenue["revenue_month"] == orders["_month"]),
        "left",
    )
    return joined.select("country", "revenue_month", "revenue", F.coalesce(F.col("orders"), F.lit(0)).alias("orders"))
