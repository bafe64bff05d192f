"""Models over the order history: RFM clusters, churn propensity, revenue forecast,
and the approximate reports for very large volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import month_start
from cartwheel.operators.kmeans import lloyd
from cartwheel.operators.lineage import checkpointed
from cartwheel.operators.sketches import approx_distinct_by_group, approx_quantiles, heavy_hitters
from cartwheel.operators.spread import spread
from cartwheel.plans.insights import rfm_features
from cartwheel.plans.reports import AsOf
from cartwheel.schema import SUM_MONEY
from cartwheel.session import new_run_dir

RFM = ["recency_days", "frequency", "monetary"]


def kmeans_rfm_segments(customers: DataFrame, orders: DataFrame, as_of: AsOf = None, k: int = 4) -> DataFrame:
    """Buyers clustered into ``k`` segments by standardised recency, frequency and spend.

    Each feature is scaled to mean 0 and population deviation 1 (left at 0
    when the deviation is 0). The start centres are the buyers with the ``k``
    smallest customer ids; segments are numbered in that order.
    """
    buyers = checkpointed(rfm_features(customers, orders, as_of).withColumn("monetary", F.col("monetary").cast("double")))
    stats = buyers.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in RFM], *[F.stddev_pop(c).alias(f"{c}_sd") for c in RFM]
    ).first()
    scaled = buyers
    for c in RFM:
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        z = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        scaled = scaled.withColumn(f"z_{c}", z.cast("double"))
    features = [f"z_{c}" for c in RFM]
    start = scaled.orderBy("customer_id").limit(k).select(*features).collect()
    assigned, _, _ = lloyd(scaled, features, [[r[f] for f in features] for r in start])
    return assigned.select("customer_id", "segment", "recency_days", "frequency", "monetary")


PROPENSITY_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "orders_last_90d", "active_months"]


def propensity_features(customers: DataFrame, orders: DataFrame, cutoff: dt.date, registered_only: bool = True) -> DataFrame:
    """Per customer, features of the order history strictly before ``cutoff``.

    Customers without history get recency 9999 and zero counts. Customers
    registered on or after ``cutoff`` are left out with ``registered_only``;
    otherwise, like those without a registration day, they have tenure 0.

    Orders and months are counted apart: counting both in one aggregation would
    copy every row for each of them.
    """
    day, order_rows = F.lit(cutoff), orders.count()
    history = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < day))
    frequency = (
        spread(history.select("customer_id", "order_id"), order_rows, "customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("frequency"))
    )
    dated = history.select("customer_id", month_start(F.col("order_date")).alias("month"), "order_date", "total_amount")
    per_month = spread(dated, order_rows, "customer_id", "month").groupBy("customer_id", "month").agg(
        F.max("order_date").alias("last_date"),
        F.sum("total_amount").alias("spent"),
        F.count_if(F.col("order_date") >= F.date_sub(day, 90)).alias("recent"),
    )
    per_customer = per_month.groupBy("customer_id").agg(
        F.max("last_date").alias("last_order_date"),
        F.sum("spent").cast("double").alias("monetary"),
        F.sum("recent").alias("orders_last_90d"),
        F.count("month").alias("active_months"),
    ).join(frequency, "customer_id")
    if registered_only:
        customers = customers.where(F.col("registration_date").isNull() | (F.col("registration_date") < day))
    return (
        customers.select("customer_id", "registration_date")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.datediff(day, F.col("last_order_date")), F.lit(9999)).cast("double").alias("recency_days"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("double").alias("frequency"),
            F.coalesce(F.col("monetary"), F.lit(0.0)).alias("monetary"),
            F.greatest(F.datediff(day, F.col("registration_date")), F.lit(0)).cast("double").alias("tenure_days"),
            F.coalesce(F.col("orders_last_90d"), F.lit(0)).cast("double").alias("orders_last_90d"),
            F.coalesce(F.col("active_months"), F.lit(0)).cast("double").alias("active_months"),
        )
    )


def ordered_within(orders: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Customer ids with an order row in ``[start, start + days)``."""
    return (
        orders.where(
            (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.date_add(F.lit(start), days))
        )
        .where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )


def churn_propensity_model(customers: DataFrame, orders: DataFrame, as_of: dt.date, horizon_days: int = 90):
    """Fits a logistic regression: will the customer order within ``horizon_days``?

    Training examples are taken as of ``as_of - horizon_days``: features from
    the history before it, the label from the following ``horizon_days``.
    Returns the fitted pipeline and the labelled training frame.
    """
    cutoff = as_of - dt.timedelta(days=horizon_days)
    # Written once: the optimiser passes over the training rows many times.
    labelled = checkpointed(
        propensity_features(customers, orders, cutoff)
        .join(ordered_within(orders, cutoff, horizon_days).withColumn("label", F.lit(1.0)), "customer_id", "left")
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    # A fitted model refers to its session, which can't be sent to tasks once it has observed a write. A stored one doesn't.
    location = f"{new_run_dir(customers.sparkSession, 'propensity')}/model"
    pipeline.fit(labelled).write().save(location)
    return PipelineModel.load(location), labelled


def churn_propensity(customers: DataFrame, orders: DataFrame, as_of: dt.date, horizon_days: int = 90) -> DataFrame:
    """Probability that each customer orders within the next ``horizon_days`` after ``as_of``.

    The model is trained on the window ending at ``as_of`` and applied to
    every customer registered before ``as_of`` with features as of ``as_of``.
    Columns: ``customer_id, order_probability, will_order, churn_risk``.
    """
    model, _ = churn_propensity_model(customers, orders, as_of, horizon_days)
    scored = model.transform(propensity_features(customers, orders, as_of, registered_only=False))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "customer_id",
        p.alias("order_probability"),
        (p >= 0.5).alias("will_order"),
        F.when(p < 0.25, "high").when(p < 0.5, "medium").otherwise("low").alias("churn_risk"),
    )


def revenue_forecast(customers: DataFrame, orders: DataFrame, horizons: int = 3) -> DataFrame:
    """Next ``horizons`` months of revenue per country from a least-squares trend.

    For country c with months t = 0..T (its first month to the last month of
    the whole table, months without rows counting as 0), the fit uses the
    closed forms of sum(t) and sum(t^2), so empty months never need rows.
    """
    last_month = orders.where(F.col("order_date").isNotNull()).agg(F.max(month_start(F.col("order_date")))).first()[0]
    if last_month is None:
        return orders.sparkSession.createDataFrame([], "country string, forecast_month date, forecast double")
    monthly = (
        orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
        .join(customers.select("customer_id", "country"), "customer_id", "inner")
        .groupBy("country", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("total_amount").cast("double").alias("y"))
    )
    # One row per country and month: the per-country window is small.
    first = F.min("month").over(Window.partitionBy("country"))
    series = monthly.withColumn("first_month", first).withColumn("last_month", F.lit(last_month))
    t = F.months_between("month", "first_month").cast("double")
    fits = series.groupBy("country", "first_month", "last_month").agg(
        F.sum("y").alias("sy"), F.sum(t * F.col("y")).alias("sty")
    )
    big_t = F.months_between("last_month", "first_month").cast("double")
    n = big_t + 1
    st = big_t * n / 2
    stt = big_t * n * (2 * big_t + 1) / 6
    slope = F.when(big_t == 0, F.lit(0.0)).otherwise((n * F.col("sty") - st * F.col("sy")) / (n * stt - st * st))
    fitted = fits.select("country", "last_month", big_t.alias("T"), slope.alias("b"), ((F.col("sy") - slope * st) / n).alias("a"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("h")
    return fitted.select("*", steps).select(
        "country",
        F.add_months("last_month", F.col("h")).alias("forecast_month"),
        (F.col("a") + F.col("b") * (F.col("T") + F.col("h"))).alias("forecast"),
    )


def _within_months(months: list) -> F.Column:
    """Rows whose order date falls in one of the given months, as date ranges."""
    condition = F.lit(False)
    for m in months:
        condition = condition | ((F.col("order_date") >= F.lit(m)) & (F.col("order_date") < F.add_months(F.lit(m), 1)))
    return condition


def approx_distinct_buyers_by_month(orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers per month; exact for small months."""
    dated = orders.where(F.col("order_date").isNotNull())
    return approx_distinct_by_group(
        dated, month_start(F.col("order_date")), "order_month", "customer_id", source_filter=_within_months
    ).select("order_month", F.col("approx").cast("long").alias("approx_buyers"))


def approx_spend_quantiles(orders: DataFrame, probabilities=(0.5, 0.9, 0.95, 0.99)) -> DataFrame:
    """Approximate quantiles of customer spend, including the top-5% entry spend."""
    spend = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast(SUM_MONEY).alias("spend"))
    )
    return approx_quantiles(spend, "spend", probabilities).select("p", F.col("spend").alias("spend_quantile"))


def approx_order_value_quantiles_by_country(customers: DataFrame, orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of order amounts per country."""
    rows = orders.where(F.col("total_amount").isNotNull()).join(
        customers.select("customer_id", "country"), "customer_id", "inner"
    )
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("q"),
    ).select("country", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the order rows, with their row counts."""
    return heavy_hitters(orders, "product_id", share).select("product_id", F.col("rows").alias("approx_rows"))
