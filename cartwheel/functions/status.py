"""Churn status of a customer from the days since their last order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "Active"
AT_RISK = "At Risk"
CHURNED = "Churned"


def churn_status(
    days_since_last_order: Column,
    at_risk_days: int = 30,
    churn_days: int = 90,
    never_ordered: str = ACTIVE,
) -> Column:
    """``Churned`` over ``churn_days``, ``At Risk`` over ``at_risk_days``, else ``Active``.

    Thresholds are strict: exactly 30 days is still Active and exactly 90 days
    still At Risk. A null day count (no dated order) gets ``never_ordered``:
    the customer report leaves it ``Active`` because both comparisons are
    unknown, while the mart calls such customers ``Churned``.
    """
    days = days_since_last_order
    return (
        F.when(days.isNull(), F.lit(never_ordered))
        .when(days > churn_days, F.lit(CHURNED))
        .when(days > at_risk_days, F.lit(AT_RISK))
        .otherwise(F.lit(ACTIVE))
    )
