"""Distributed operators against their single-machine definitions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.functions.money import round_div
from cartwheel.functions.text import email_key, email_key_text
from cartwheel.operators.ranking import assign_consecutive_ids, global_rank
from cartwheel.operators.versions import current_orders


def _values(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = [(i, None if rng.random() < 0.05 else Decimal(rng.randint(0, 400)) / 4) for i in range(n)]
    return spark.createDataFrame(rows, "id long, v decimal(12,2)")


def test_dense_and_min_rank_match_builtin_windows(spark):
    df = _values(spark)
    for descending in (True, False):
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
        w = Window.orderBy(order)
        expected = {r.id: (r.d, r.m) for r in df.select("id", F.dense_rank().over(w).alias("d"), F.rank().over(w).alias("m")).collect()}
        dense = {r.id: r.rank for r in global_rank(df, "v", descending=descending, buckets=7).collect()}
        low = {r.id: r.rank for r in global_rank(df, "v", descending=descending, method="min", buckets=5).collect()}
        for i, (d, m) in expected.items():
            assert dense[i] == d
            assert low[i] == m


def test_consecutive_ids_follow_the_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 10**9), rng.randint(0, 5), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    ids = assign_consecutive_ids(df, "id", ["a", "b", "c"], start=101, buckets=6).collect()
    ordered = sorted(ids, key=lambda r: (r.a, r.b, r.c))
    assert [r.id for r in ordered] == list(range(101, 101 + len(rows)))


@settings(max_examples=60, deadline=None)
@given(
    st.integers(min_value=-10**15, max_value=10**15),
    st.integers(min_value=-10**9, max_value=10**9).filter(lambda d: d != 0),
)
def test_round_div_is_the_exact_quotient_rounded_half_away(spark, cents, den):
    num = Decimal(cents) / 100
    expected = _exact_round(cents, den)
    got = spark.createDataFrame([(num, den)], "n decimal(22,2), d long").select(round_div(F.col("n"), F.col("d"))).first()[0]
    assert got == expected


def _exact_round(cents: int, den: int) -> Decimal:
    """``cents / 100 / den`` rounded to cents, half away from zero, in integers."""
    sign = -1 if (cents < 0) != (den < 0) else 1
    q, r = divmod(abs(cents), abs(den))
    if 2 * r >= abs(den):
        q += 1
    return (Decimal(sign * q) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_round_div_null_on_zero(spark):
    row = spark.createDataFrame([(Decimal("1.00"), 0)], "n decimal(12,2), d long").select(round_div(F.col("n"), F.col("d"))).first()
    assert row[0] is None


def test_email_key(spark):
    # Made-up addresses for the test.
    emails = ["José.Núñez@Example.com", "jose.nunez@example.com", "jose.nunez@example.com ", "ÅSA@x.se", "A B@X.se\n", "", "İ@x.se", None]
    got = [r[0] for r in spark.createDataFrame([(e,) for e in emails], "e string").select(email_key(F.col("e"))).collect()]
    assert got == [email_key_text(e) for e in emails]
    assert got[0] == got[1] != got[2]
    assert got[3] == "asa@x.se"


def test_current_version_does_not_depend_on_slicing(spark, sf0001):
    from cartwheel.sources.extracts import read_extract

    orders = read_extract(spark, sf0001, "shop_orders")
    whole = sorted(tuple(r) for r in current_orders(orders).collect())
    parts = orders.randomSplit([0.3, 0.3, 0.4], seed=5)
    merged = None
    for part in reversed(parts):
        merged = current_orders(part if merged is None else merged.unionByName(part))
    assert sorted(tuple(r) for r in merged.collect()) == whole
    again = sorted(tuple(r) for r in current_orders(merged.unionByName(orders)).collect())
    assert again == whole
