"""Lloyd's k-means with a fixed start, as distributed DataFrame passes.

Each round is one aggregate over the points: every point is assigned to its
nearest centre (ties to the lower index) under the current centres and, in
the same pass, under the previous ones; the aggregate returns the new centre
means and how many assignments changed. Only the ``k`` centres travel to the
driver. Points are checkpointed once, so rounds do not re-read their sources.

``pyspark.ml.clustering.KMeans`` is not used because its start (random or
k-means||) and its stopping rule (centre movement) differ from the fixed
start and the "no assignment changed" rule needed here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.lineage import checkpointed

Centres = list[list[float]]


def _distances(features: Sequence[str], centres: Centres, prefix: str) -> list[Column]:
    """Squared Euclidean distance to each centre, one column per centre."""
    return [
        sum(((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)), F.lit(0.0)).alias(f"{prefix}{j}")
        for j, c in enumerate(centres)
    ]


def _first_smallest(columns: Sequence[str]) -> Column:
    """0-based index of the smallest value; ties go to the lower index."""
    values = F.array(*[F.col(c) for c in columns])
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def nearest(points: DataFrame, features: Sequence[str], centres: Centres, out: str = "segment") -> DataFrame:
    """Adds ``out``: index of the nearest centre, ties to the lower index."""
    dists = _distances(features, centres, "_d")
    names = [f"_d{j}" for j in range(len(centres))]
    return points.select("*", *dists).withColumn(out, _first_smallest(names)).drop(*names)


def lloyd(points: DataFrame, features: Sequence[str], initial: Centres, max_rounds: int = 50) -> tuple[DataFrame, Centres, int]:
    """Runs Lloyd's rounds from ``initial``; returns (points with ``segment``, centres, rounds).

    A round assigns every point; if no assignment changed since the previous
    round the run stops, otherwise each centre moves to its members' mean (a
    centre without members stays). At most ``max_rounds`` rounds.
    """
    # Checkpointed once for lineage, and kept in memory for the rounds.
    pts = checkpointed(points).persist()
    current = [list(map(float, c)) for c in initial]
    used: Centres | None = None
    final = current
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        assigned = nearest(pts.select(*features), features, current, "segment")
        if used is not None:
            assigned = nearest(assigned, features, used, "_previous")
            changed = F.col("segment") != F.col("_previous")
        else:
            changed = F.lit(True)
        stats = (
            assigned.groupBy("segment")
            .agg(F.count_if(changed).alias("changed"), *[F.avg(f).alias(f) for f in features])
            .collect()
        )
        if used is not None and sum(r["changed"] for r in stats) == 0:
            final = current
            break
        moved = [list(c) for c in current]
        for r in stats:
            moved[r["segment"]] = [float(r[f]) for f in features]
        used, current = current, moved
        final = used
    pts.unpersist()
    # Reads the checkpointed points, so the result outlives the cache.
    return nearest(pts, features, final), final, rounds
