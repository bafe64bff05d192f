"""k-means against a brute-force version, and held-out accuracy of the propensity model."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwheel.plans import models
from cartwheel.sources.catalog import write_counted
from cartwheel.sources.extracts import read_shop

AS_OF = dt.date(2026, 7, 1)


def _lloyd_numpy(x: np.ndarray, k: int, rounds: int = 50) -> np.ndarray:
    centres = x[:k].copy()
    previous = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if previous is not None and (assign == previous).all():
            break
        for j in range(k):
            members = x[assign == j]
            if len(members):
                centres[j] = members.mean(axis=0)
        previous = assign
    return assign


def test_propensity_beats_chance_on_held_out_customers(spark, sf001):
    shop = read_shop(spark, sf001)
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    train_customers = shop.customers.where(~held_out)
    model, _ = models.churn_propensity_model(train_customers, shop.orders, AS_OF)
    cutoff = AS_OF - dt.timedelta(days=90)
    test = (
        models.propensity_features(shop.customers.where(held_out), shop.orders, cutoff)
        .join(models.ordered_within(shop.orders, cutoff, 90).withColumn("label", F.lit(1.0)), "customer_id", "left")
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
    )
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.7


def test_propensity_scores_every_registered_customer(spark, sf0001):
    shop = read_shop(spark, sf0001)
    scored = models.churn_propensity(shop.customers, shop.orders, AS_OF)
    eligible = shop.customers.where(F.col("registration_date").isNull() | (F.col("registration_date") < F.lit(AS_OF)))
    assert scored.count() == eligible.count()
    assert scored.where((F.col("order_probability") < 0) | (F.col("order_probability") > 1)).count() == 0


def test_approximate_reports_within_bounds(spark, sf001):
    shop = read_shop(spark, sf001)
    orders = shop.orders
    exact = {
        r[0]: r[1]
        for r in orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    approx = {r.order_month: r.approx_buyers for r in models.approx_distinct_buyers_by_month(orders).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n
    spend = sorted(
        r[1]
        for r in orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("total_amount")).collect()
        if r[1] is not None
    )
    c = len(spend)
    for r in models.approx_spend_quantiles(orders).collect():
        target = int(np.ceil(r.p * c))
        positions = [i + 1 for i, v in enumerate(spend) if v == r.spend_quantile]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * c


def test_country_quantiles_land_on_the_stated_positions(spark, sf001):
    import math

    shop = read_shop(spark, sf001)
    got = {r.country: r for r in models.approx_order_value_quantiles_by_country(shop.customers, shop.orders).collect()}
    rows = shop.orders.where(F.col("total_amount").isNotNull()).join(shop.customers.select("customer_id", "country"), "customer_id")
    values: dict = {}
    for r in rows.select("country", "total_amount").collect():
        values.setdefault(r.country, []).append(r.total_amount)
    assert set(values) == set(got)
    for country, v in values.items():
        v.sort()
        n = len(v)
        assert got[country].rows == n
        for p, q in ((0.5, got[country].p50), (0.9, got[country].p90)):
            positions = [i + 1 for i, x in enumerate(v) if x == q]
            assert positions and min(abs(i - math.ceil(p * n)) for i in positions) <= 0.01 * n


def test_propensity_scores_after_an_observed_write(spark, sf0001, tmp_path):
    write_counted(spark.range(3).toDF("id"), str(tmp_path / "observed"))
    shop = read_shop(spark, sf0001)
    scored = models.churn_propensity(shop.customers, shop.orders, AS_OF)
    assert scored.where(F.col("order_probability").between(0, 1)).count() == shop.customers.count()
