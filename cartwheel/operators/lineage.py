"""Cutting lineage for DataFrames that are read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.session import new_run_dir, workspace_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Used where a plan reads the same intermediate result several times (counts,
    cut points, totals, the final join): the work is done once, and a lost
    executor does not force the whole lineage to run again.
    """
    workspace_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared workspace and read back.

    Like ``checkpointed``, for whole tables: compressed columns take about a
    quarter of a checkpoint's space, and later reads skip those not needed.
    """
    location = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
