"""Allowing and blocking web addresses by host and path rules.

A rule fits its host and all subdomains where the address's path starts with
the rule's path. With host labels reversed (``news.example.org`` becomes
``org.example.news.``) a host and its subdomains form one interval of the sorted
keys, and intervals of different rules are nested or apart. One sorted sweep
over interval borders and addresses therefore knows at every address which
rules are open, like a stack: each border carries the rules open after it.
Among these, the longest whose path fits decides.

Addresses are dealt evenly over slices whatever their hosts, and every slice
sweeps over all borders. So a host that holds most of the table is no larger a
task than any other. Rule lists are meant to be policy-sized: every slice
holds a copy of the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ENTRY = "struct<size:int,path:string,rule:string,verdict:string>"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    """Labels in reverse order, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(rules: DataFrame) -> DataFrame:
    """Start and end of every rule host's interval with the rules that are open from there on."""
    rules = rules.select("host", F.struct(
        (F.length("host") + F.length("path")).alias("size"), "path", F.concat("host", "path").alias("rule"), "verdict"
    ).cast(_ENTRY).alias("entry"))
    own = rules.groupBy("host").agg(F.collect_list("entry").alias("entries"))
    # a host's suffixes: itself and every domain above it
    labels = F.split("host", r"\.")
    depth = F.size(labels)
    above = own.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), depth), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(labels, depth - k + 1, k), ".").alias("suffix"))
    )).alias("up")).select("host", "up.*", (F.col("up.suffix") != F.col("host")).alias("outer"))
    held = above.join(own.select(F.col("host").alias("suffix"), "entries"), "suffix")
    open_at = held.groupBy("host").agg(
        F.flatten(F.collect_list("entries")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer"), F.col("entries")))).alias("after"),
    )
    start = open_at.select(_key(F.col("host")).alias("key"), F.col("inside").alias("open"))
    # "/" is the character after ".", so this is the first key behind all subdomains
    end = open_at.select(F.regexp_replace(_key(F.col("host")), r"\.$", "/").alias("key"), F.col("after").alias("open"))
    return start.unionByName(end)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the `url` of every row by `rules` (host, path, verdict).

    Returns page_id, host, path, rule (host and path of the deciding rule, null
    if none fits) and verdict (`default` if none fits). Null addresses and those
    without ``://`` have an empty host and path, which no rule fits. Repeated
    rows are judged each by itself. Of equally long rules the one that sorts
    last decides.
    """
    spark = pages.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    address = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    address = address.withColumns({
        "key": _key(F.col("host")), "at": F.lit(1), "open": F.lit(None).cast(f"array<{_ENTRY}>"),
        "slice": F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(slices)).cast("int"),
    })
    borders = _borders(rules.dropna(subset=["host", "path", "verdict"]).distinct()).select(
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
        "key", F.lit(0).alias("at"), "open", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
    )
    sweep = Window.partitionBy("slice").orderBy("key", "at").rowsBetween(Window.unboundedPreceding, 0)
    swept = address.unionByName(borders).withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("at = 1")
    fitting = F.filter("open", lambda entry: F.startswith(F.col("path"), entry["path"]))
    return swept.withColumn("best", F.array_max(fitting)).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
