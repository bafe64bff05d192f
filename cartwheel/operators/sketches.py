"""Approximate aggregates for very large order volumes.

- Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  which merges map-side like any aggregate. Small groups, where a sketch's
  relative error is most visible, are recounted exactly from their own rows.
- Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
  across partitions); with accuracy ``A`` the rank error is at most ``n / A``
  and the answer is always a value that occurs in the data.
- Heavy hitters over a bounded key space (a product catalogue) are a plain
  one-pass hash aggregate: its state is one counter per key and it combines
  map-side, so it is cheaper than a sketch and exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_group(
    df: DataFrame,
    group: Column,
    group_name: str,
    value: str,
    rsd: float = 0.01,
    exact_below: int = 200,
    source_filter: Callable[[list], Column] | None = None,
) -> DataFrame:
    """Estimated distinct ``value`` per group; groups estimated under
    ``exact_below`` are recounted exactly.

    The recount reads only the rows of those small groups. ``source_filter``
    turns the list of small groups into a condition on the source columns
    (for months, date ranges), which Spark can push into the Parquet scan.
    """
    rows = df.where(F.col(value).isNotNull()).withColumn(group_name, group)
    estimates = rows.groupBy(group_name).agg(F.approx_count_distinct(value, rsd).alias("estimate"))
    small = [r[group_name] for r in estimates.where(F.col("estimate") < exact_below).select(group_name).collect()]
    if not small:
        return estimates.select(group_name, F.col("estimate").alias("approx"))
    subset = df.where(source_filter(small)) if source_filter else df
    exact = (
        subset.where(F.col(value).isNotNull())
        .withColumn(group_name, group)
        .where(F.col(group_name).isin(small))
        .groupBy(group_name)
        .agg(F.count_distinct(value).alias("exact"))
    )
    return estimates.join(exact, group_name, "left").select(
        group_name, F.coalesce(F.col("exact"), F.col("estimate")).alias("approx")
    )


def approx_quantiles(df: DataFrame, value: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability: ``p`` and the approximate quantile ``value``."""
    probs = [float(p) for p in probabilities]
    summary = df.where(F.col(value).isNotNull()).agg(F.percentile_approx(value, probs, accuracy).alias("q"))
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("v"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").alias(value))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-null key, with their row counts.

    One pass over the rows: the total is summed over the per-key counts, a
    table with one row per key of a bounded key space.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))  # one row
    return counts.crossJoin(F.broadcast(total)).where(F.col("rows") >= F.col("_total") * F.lit(share)).drop("_total")
