"""Streaming sources and idempotent sinks.

File sources read Parquet files as they appear in a folder, under a declared
schema. Two kinds of sink give exactly-once results across restarts:

- the Parquet file sink, whose commit log lists exactly the files of
  committed batches (used for plain appends), and
- ``foreachBatch`` writes into ``<folder>/micro_batch=<n>``: a batch that is run
  again after a restart has the same id and the same rows, and overwrites its
  own folder, so nothing is lost or doubled.

Upsert tables are logs of such batch folders; the current table is the row of
each key from the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def file_stream(spark: SparkSession, folder: str, stem: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """The Parquet tables ``<stem>*.parquet`` of ``folder`` as a stream, under ``schema``; each is a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder}/{stem}*.parquet")


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Processes everything available now, then stops; errors are raised."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/micro_batch={batch_id}")

    return write


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batch folders as one DataFrame with a ``micro_batch`` column (empty if none)."""
    with_id = T.StructType([*schema.fields, T.StructField("micro_batch", T.LongType(), True)])
    try:
        return spark.read.schema(with_id).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_id)


def latest_batch(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of the most recent batch folder."""
    batches = read_batches(spark, folder, schema)
    last = batches.agg(F.max("micro_batch")).first()[0]
    return batches.where(F.col("micro_batch") == F.lit(last)).drop("micro_batch")


def latest_per_key(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current upsert table: for each key, its row from the latest batch that wrote it."""
    batches = read_batches(spark, folder, schema)
    values = [c for c in schema.names if c not in keys]
    latest = F.max(F.struct(F.col("micro_batch"), *[F.col(c) for c in values])).alias("_latest")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
