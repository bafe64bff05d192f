"""Reproducible sampling: exact-size draws with replacement and Bernoulli samples.

``DataFrame.sample`` depends on the partitioning and cannot give an exact
count. Both operators here decide each row with a seeded hash, so the same
input, size and seed give the same rows on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.draws import seeded_int, seeded_unit
from cartwheel.session import parts_for_rows

#: Rows are numbered within buckets of about this size.
ROWS_PER_BUCKET = 1_000_000


def sample_with_replacement(
    df: DataFrame, n: int, seed: int, order_key: str, draw_col: str = "draw", rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Exactly ``n`` rows of ``df`` drawn uniformly with replacement.

    Rows fall into buckets by a hash of all columns, and each bucket numbers
    its rows in ``order_key`` order, ties broken by the other columns. Draw
    ``i`` picks place ``hash(seed, i) mod N`` of the buckets laid end to end.
    Only the bucket sizes, one number per million rows, reach the driver; the
    table is never sorted as a whole. Equal rows are numbered as one with a
    count, so that a row repeated very often doesn't burden its bucket.
    """
    total = df.count()
    if total == 0:
        raise ValueError("cannot sample from an empty table")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts_for_rows(total, rows_per_bucket))).alias("_bucket")
    sizes = df.groupBy(bucket).count().orderBy("_bucket").toPandas()
    buckets, ends = sizes["_bucket"].to_numpy(np.int64), np.cumsum(sizes["count"].to_numpy(np.int64))
    starts = ends - sizes["count"].to_numpy(np.int64)

    @F.pandas_udf("_bucket long, _place long")
    def locate(position: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(ends, position, side="right")
        return pd.DataFrame({"_bucket": buckets[at], "_place": position - starts[at]})

    in_order = Window.partitionBy("_bucket").orderBy(order_key, *[c for c in df.columns if c != order_key])
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).select("*", bucket)
    end = F.sum("_copies").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = distinct.withColumn("_end", end).withColumn("_place", F.explode(F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1)))
    draws = df.sparkSession.range(1, n + 1).select(F.col("id").alias(draw_col), locate(seeded_int(seed, "draw", 0, total - 1, F.col("id"))).alias("_at"))
    return draws.select(draw_col, "_at.*").join(placed, ["_bucket", "_place"]).select(draw_col, *df.columns)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: Sequence[str]) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    ``identity`` columns must tell every row apart, copies included; the decision is
    a seeded hash of them. A narrow filter: no shuffle.
    """
    keys = [F.col(c) for c in identity]
    return df.where(seeded_unit(seed, "bernoulli", *keys) < F.lit(float(fraction)))
