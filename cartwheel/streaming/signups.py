"""Signup batches as a stream: validate lines and add accepted customers.

The customer table lies in one folder per micro-batch, the customers known at
the first start in folder -1. Lines are processed in (submitted_at, batch_id,
line_no) order against the table as earlier micro-batches left it. A
micro-batch run again after a restart gives the same result and overwrites
its own folders: no line is lost or added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.text import email_key
from cartwheel.operators.ranking import assign_consecutive_ids
from cartwheel.schema import RAW_SIGNUPS, TEXT_LIMITS
from cartwheel.streaming.sinks import file_stream, read_batches, run_until_caught_up

SIGNUPS_STEM = "customer_signups"
LINE_ORDER = ["submitted_at", "batch_id", "line_no"]

_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("registration_date", T.DateType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("email_key", T.StringType(), True),
    ]
)
_LINES = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
    ]
)


def _line_status(lines: DataFrame, known_keys: DataFrame) -> DataFrame:
    limits = TEXT_LIMITS["customers"]
    too_long = (
        (F.char_length("customer_name") > limits["customer_name"])
        | (F.char_length("email") > limits["email"])
        | F.coalesce(F.char_length("country") > limits["country"], F.lit(False))
    )
    keyed = lines.withColumn("email_key", email_key(F.col("email"))).join(
        known_keys.select("email_key", F.lit(True).alias("_known")).distinct(), "email_key", "left"
    )
    missing = F.col("customer_name").isNull() | F.col("email").isNull() | F.col("registration_date").isNull()
    early = F.when(missing, "missing_field").when(too_long, "too_long").when(F.col("_known"), "existing_email")
    checked = keyed.withColumn("status", early).drop("_known")
    candidates = checked.where(F.col("status").isNull())
    first = candidates.groupBy("email_key").agg(F.min(F.struct(*LINE_ORDER)).alias("_first"))
    decided = candidates.join(first, "email_key").withColumn(
        "status", F.when(F.struct(*LINE_ORDER) == F.col("_first"), "added").otherwise("existing_email")
    ).drop("_first")
    return decided.unionByName(checked.where(F.col("status").isNotNull()))


def signup_intake(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    customers: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Runs the signup stream; returns the number of lines per status.

    Statuses: ``missing_field``, ``too_long``, ``existing_email`` (the email
    matches a customer or an earlier added line, ignoring case and accents) or
    ``added``. Added customers get new ids above every existing id.
    """
    # Captured once, when the stream first starts; a restart goes on from the stream's table.
    table_dir = f"{work_dir}/customers"
    columns = [F.col(field.name).cast(field.dataType).alias(field.name) for field in _CUSTOMERS[:-1]]
    customers.select(*columns, email_key(F.col("email")).alias("email_key")).write.mode("ignore").parquet(f"{table_dir}/micro_batch=-1")
    lines_dir = f"{work_dir}/lines"

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, table_dir, _CUSTOMERS).where(F.col("micro_batch") < batch_id)
        known = earlier.where(F.col("email_key").isNotNull())
        start = int(earlier.agg(F.max("customer_id")).first()[0] or 0) + 1
        decided = _line_status(batch, known).persist()
        added = assign_consecutive_ids(decided.where(F.col("status") == "added"), "customer_id", LINE_ORDER, start=start)
        added.select(
            "customer_id",
            "customer_name",
            "email",
            "country",
            "registration_date",
            F.current_timestamp().alias("created_at"),
            "email_key",
        ).write.mode("overwrite").parquet(f"{table_dir}/micro_batch={batch_id}")
        new_ids = spark.read.parquet(f"{table_dir}/micro_batch={batch_id}").select(
            F.col("email_key").alias("_k"), F.col("customer_id").alias("_id")
        )
        lines = decided.join(
            new_ids, (decided["email_key"] == new_ids["_k"]) & (decided["status"] == "added"), "left"
        ).select("batch_id", "line_no", "status", F.col("_id").alias("customer_id"))
        lines.write.mode("overwrite").parquet(f"{lines_dir}/micro_batch={batch_id}")
        decided.where(F.col("status") != "added").write.mode("overwrite").parquet(
            f"{work_dir}/quarantine/micro_batch={batch_id}"
        )
        decided.unpersist()

    run_until_caught_up(
        file_stream(spark, source_dir, SIGNUPS_STEM, RAW_SIGNUPS, max_files)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/_checkpoints/signups")
    )
    return (
        read_batches(spark, lines_dir, _LINES)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def customer_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The customer table as the signup stream has left it."""
    return read_batches(spark, f"{work_dir}/customers", _CUSTOMERS).drop("micro_batch", "email_key")


def added_customers(spark: SparkSession, work_dir: str) -> DataFrame:
    """Customers added by the signup stream so far."""
    return read_batches(spark, f"{work_dir}/customers", _CUSTOMERS).where(F.col("micro_batch") >= 0).drop("micro_batch", "email_key")
