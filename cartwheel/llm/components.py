"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.lineage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of `edges` (a, b: long): node, root.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then does the same with its
    smaller neighbours. The work per step is in proportion to the edges, the
    number of steps grows with the logarithm of the longest path. Smallest
    neighbours are aggregated before the shuffle, so a node with very many
    edges is no bottleneck.
    """
    # what produces the edges may be costly, and hooking reads them more than once
    ordered = checkpointed(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    stars = checkpointed(_hook(ordered))
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before and now[0]:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        stars = checkpointed(_hook(larger))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _hook(edges: DataFrame) -> DataFrame:
    """Tie every node u and its smaller neighbours v to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return least.select("u", F.col("low").alias("v")).unionByName(moved).distinct()


def smallest_reached(linked: DataFrame, values: DataFrame, parts: int = 256) -> DataFrame:
    """Smallest value in the component of every linked node: node, least.

    `linked` is what `connected_components` returns, `values` holds node and
    value. A component may hold very many nodes, so its smallest value is found
    and handed back by parts.
    """
    tied = values.join(linked, "node").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts)))
    lowest = tied.groupBy("root", "part").agg(F.min("value").alias("value"))
    least = lowest.join(lowest.groupBy("root").agg(F.min("value").alias("least")), "root").select("root", "part", "least")
    return tied.join(least, ["root", "part"]).select("node", "least")
