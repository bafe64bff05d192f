"""Current version of each key among repeated and corrected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is largest on ``precedence``, in turn.

    Nulls count as smallest in every precedence column. The choice is a
    ``max`` over a struct of the precedence columns followed by the rest, so
    it is an ordinary aggregate: partial results combine map-side, the result
    does not depend on input order or slicing, and applying it again changes
    nothing. Rows equal on every column are one version.
    """
    rest = [c for c in df.columns if c != key and c not in precedence]
    latest = F.max(F.struct(*[F.col(c) for c in precedence], *[F.col(c) for c in rest])).alias("_v")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_v.{c}").alias(c) for c in df.columns if c != key]).select(
        *df.columns
    )


ORDER_PRECEDENCE = ["created_at", "total_amount", "quantity", "product_id", "customer_id", "order_date"]


def current_orders(orders: DataFrame) -> DataFrame:
    """Current version of each order id: latest ``created_at`` (null oldest), then
    larger amount, quantity, product, customer and order date, nulls smallest."""
    return current_versions(orders, "order_id", ORDER_PRECEDENCE)
