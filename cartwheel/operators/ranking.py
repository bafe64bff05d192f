"""Global ranks and consecutive ids without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row to one task.
Both operators here split the ordered domain into value ranges instead:

1. cut points come from ``approxQuantile`` (a few numbers on the driver),
2. each value's range bucket is a pure function of the value, so ties share a
   bucket and a recomputed partition gives the same buckets,
3. ranks or row numbers are computed inside each bucket by a window
   partitioned by bucket,
4. the bucket totals (one number per bucket) give each bucket's offset.

Ranks are computed over the *distinct* values and joined back, so a value held
by a third of all rows is one row in the ranking step; the join back on the
value is a normal equi-join that adaptive execution can split when skewed.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.lineage import checkpointed

# Target number of distinct values (or rows) ranked by one task.
ROWS_PER_BUCKET = 2_000_000
_BUCKET = "_range_bucket"


def _bucket_count(n: int, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    return max(1, -(-n // ROWS_PER_BUCKET))


def _with_range_bucket(df: DataFrame, key: Column, n_buckets: int) -> DataFrame:
    """Adds ``_range_bucket``: 0-based range of ``key`` (a numeric sort key)."""
    keyed = df.withColumn("_sort_key", key.cast("double"))
    if n_buckets <= 1:
        return keyed.withColumn(_BUCKET, F.lit(0)).drop("_sort_key")
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = keyed.stat.approxQuantile("_sort_key", probs, 1.0 / (4 * n_buckets))
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_sort_key", outputCol="_bucket_d", handleInvalid="keep")
    return (
        bucketizer.transform(keyed)
        .withColumn(_BUCKET, F.col("_bucket_d").cast("int"))
        .drop("_sort_key", "_bucket_d")
    )


def _with_offsets(bucketed: DataFrame, totals: dict[int, int]) -> tuple[DataFrame, int]:
    """Adds ``_offset``, the total of all earlier buckets, and returns the grand total.

    One bucket needs no join. Otherwise the offsets are a table with one row
    per bucket, so one for every ``ROWS_PER_BUCKET`` values, broadcast into an equi-join.
    """
    buckets = sorted(totals)
    offsets = [0, *itertools.accumulate(totals[b] for b in buckets)]
    if len(buckets) <= 1:
        return bucketed.withColumn("_offset", F.lit(0).cast("long")), offsets[-1]
    table = bucketed.sparkSession.createDataFrame(
        list(zip(buckets, offsets[:-1])), f"{_BUCKET} int, _offset long"
    )
    return bucketed.join(F.broadcast(table), _BUCKET, "inner"), offsets[-1]


def global_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str = "rank",
    descending: bool = True,
    method: str = "dense",
    buckets: int | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Adds ``rank_col``: the rank of ``value_col`` over all rows of ``df``.

    ``method="dense"`` gives ranks without gaps (``dense_rank``); ``"min"``
    gives one plus the number of rows ordered strictly before (``rank``).
    Nulls rank after every value. ``value_col`` must be numeric. ``buckets``
    forces the number of value ranges; by default it follows the number of
    distinct values. With ``weight_col``, a row counts as that many rows for
    ``"min"`` ranks.
    """
    if method not in ("dense", "min"):
        raise ValueError("method must be 'dense' or 'min'")
    value = F.col(value_col)
    df = checkpointed(df)
    values = checkpointed(
        df.where(value.isNotNull())
        .groupBy(value_col)
        .agg((F.sum(weight_col) if weight_col else F.count(F.lit(1))).alias("_copies"))
    )
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.sum("_copies").alias("rows")).first()
    n_values = int(stats["n"])
    n_buckets = _bucket_count(n_values, buckets)
    sort_key = -value if descending else value
    bucketed = _with_range_bucket(values, sort_key, n_buckets)

    order = value.desc() if descending else value.asc()
    in_bucket = Window.partitionBy(_BUCKET).orderBy(order)
    if method == "dense":
        local = F.row_number().over(in_bucket)
        weight = F.lit(1)
    else:
        before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
        local = F.coalesce(F.sum("_copies").over(before), F.lit(0)) + F.lit(1)
        weight = F.col("_copies")

    if n_buckets == 1:
        totals = {0: n_values if method == "dense" else int(stats["rows"] or 0)} if n_values else {}
    else:
        totals = {
            row[_BUCKET]: int(row["size"])
            for row in bucketed.groupBy(_BUCKET).agg(F.sum(weight).alias("size")).collect()
        }
    with_offset, total = _with_offsets(bucketed.withColumn("_local", local), totals)
    ranked = with_offset.select(value_col, (F.col("_local") + F.col("_offset")).cast("long").alias(rank_col))
    null_rank = total + 1
    return df.join(ranked, on=value_col, how="left").withColumn(
        rank_col, F.coalesce(F.col(rank_col), F.lit(null_rank).cast("long"))
    )


def assign_consecutive_ids(
    df: DataFrame,
    id_col: str,
    order_cols: Sequence[str],
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``id_col`` = ``start``, ``start + 1``, ... in the order of ``order_cols``.

    The order must be total (no two rows equal on ``order_cols``) for the ids to
    be reproducible. The first order column must be numeric, a date or a
    timestamp; it defines the value ranges. ``monotonically_increasing_id``
    would leave gaps, and ``zipWithIndex`` needs the RDD API.
    """
    first = F.col(order_cols[0])
    dtype = dict(df.dtypes)[order_cols[0]]
    if dtype.startswith("timestamp"):
        key = F.unix_micros(first.cast("timestamp"))
    elif dtype == "date":
        key = F.unix_date(first)
    else:
        key = first
    df = checkpointed(df)
    n_rows = df.count()
    bucketed = _with_range_bucket(df, F.coalesce(key.cast("double"), F.lit(float("-inf"))), _bucket_count(n_rows, buckets))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    local = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))
    totals = {row[_BUCKET]: int(row["count"]) for row in bucketed.groupBy(_BUCKET).count().collect()}
    with_offset, _ = _with_offsets(bucketed.withColumn("_local", local), totals)
    ids = (F.col("_local") + F.col("_offset") + F.lit(start - 1)).cast("long")
    return with_offset.withColumn(id_col, ids).drop(_BUCKET, "_local", "_offset")
