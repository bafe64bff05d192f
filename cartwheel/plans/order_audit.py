"""Why a delivered order row does or doesn't count: one cause per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import month_start
from cartwheel.operators.spread import spread
from cartwheel.operators.versions import ORDER_PRECEDENCE
from cartwheel.schema import MONEY_LIMIT, ORDER_COLUMNS, SUM_MONEY


def audit_orders(orders: DataFrame, customer_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Every distinct order row with its ``cause`` and the number of ``rows`` it stands for.

    Of rows equal in all columns, all but one are ``redelivered``. Of what
    remains, each order id has one current version (``current_orders``); the
    others are ``superseded``. A current version is ``null_field``,
    ``unknown_customer``, ``unknown_product``, ``amount_out_of_range`` or,
    when nothing is wrong with it, ``ok``. ``rows`` add up to the input's rows.

    One shuffle by order id serves both the copies and the versions.
    """
    version = F.struct(*ORDER_PRECEDENCE)
    distinct = (
        spread(orders.select(*ORDER_COLUMNS), orders.count(), "order_id")
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_latest", F.max(version).over(Window.partitionBy("order_id")))
        .withColumn("_current", version.eqNullSafe(F.col("_latest")))
        .drop("_latest")
    )
    known_c = customer_ids.select("customer_id").distinct().withColumn("_known_c", F.lit(True))
    known_p = product_ids.select("product_id").distinct().withColumn("_known_p", F.lit(True))
    required = ["customer_id", "product_id", "order_date", "quantity", "total_amount"]
    cause = (
        F.when(~F.col("_current"), "superseded")
        .when(F.greatest(*[F.col(c).isNull() for c in required]), "null_field")
        .when(F.col("_known_c").isNull(), "unknown_customer")
        .when(F.col("_known_p").isNull(), "unknown_product")
        .when(F.abs("total_amount") >= MONEY_LIMIT, "amount_out_of_range")
        .otherwise("ok")
    )
    parts = F.array(
        F.struct(cause.alias("cause"), F.lit(1).cast("long").alias("rows")),
        F.struct(F.lit("redelivered").alias("cause"), (F.col("_copies") - 1).alias("rows")),
    )
    return (
        distinct.join(known_c, "customer_id", "left")
        .join(known_p, "product_id", "left")
        .select(*ORDER_COLUMNS, F.explode(parts).alias("_part"))
        .select(*ORDER_COLUMNS, "_part.*")
        .where(F.col("rows") > 0)
    )


def revenue_reconciliation(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows and revenue per order month and cause.

    The causes add up to what a plain sum over all delivered rows reports; the
    ``ok`` rows are the revenue of valid current orders.
    """
    return (
        audit_orders(orders, customers, products)
        .groupBy(month_start(F.col("order_date")).alias("order_month"), "cause")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum(F.col("total_amount") * F.col("rows")), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        )
    )
