"""Runnable jobs: each takes a Spark session and a folder of shop extracts.

A job reads the extracts it needs (``<folder>/<table>.parquet``), runs one
report or maintenance task from ``cartwheel.plans`` and returns the result as
a DataFrame. Jobs that write tables put them under the folder named by
``spark.checkpoint.dir``.

The reporting day defaults to the extracts' closing day plus one, 2026-07-01;
set ``spark.cartwheel.asOf`` (ISO date) to report as of another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

AS_OF_KEY = "spark.cartwheel.asOf"
EXTRACT_AS_OF = "2026-07-01"


def report_day(spark: SparkSession) -> dt.date:
    """The reporting day of a job run."""
    return dt.date.fromisoformat(spark.conf.get(AS_OF_KEY, EXTRACT_AS_OF))
