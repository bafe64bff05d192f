"""Integrity rules and data-quality checks.

Spark's Parquet tables accept any row, so the declared keys, uniqueness,
``NOT NULL``, lengths and references are checked here. Each check returns a
DataFrame of violations that can be counted, shown or written to a quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import email_key
from cartwheel.operators.lineage import checkpointed
from cartwheel.schema import MONEY_COLUMNS, MONEY_LIMIT, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS
from cartwheel.plans.reports import table_row_counts
from cartwheel.sources.catalog import recorded_rows


class CheckFailed(AssertionError):
    """A check that must pass found violations."""


def check_row_counts(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    expected: Mapping[str, int],
    fail: bool = False,
) -> DataFrame:
    """Actual against expected sizes of the three tables.

    ``expected`` maps ``Customers``, ``Products`` and ``Orders`` to row counts.
    With ``fail=True`` a mismatch raises ``CheckFailed`` after the comparison.
    """
    spark = customers.sparkSession
    wanted = spark.createDataFrame(
        [(name, int(expected[name])) for name in ("Customers", "Products", "Orders")],
        "table_name string, expected_count bigint",
    )
    actual = table_row_counts(customers, products, orders).withColumnRenamed("row_count", "actual_count")
    result = wanted.join(actual, "table_name").select(
        "table_name",
        "expected_count",
        "actual_count",
        (F.col("expected_count") == F.col("actual_count")).alias("matches"),
    )
    if fail:
        bad = [r["table_name"] for r in result.where(~F.col("matches")).collect()]
        if bad:
            raise CheckFailed(f"row counts differ for {', '.join(bad)}")
    return result


def check_recorded_row_counts(spark: SparkSession, database: str, fail: bool = True) -> DataFrame:
    """Sizes of a database's shop tables against the row counts stored when they were written.

    Finds files that were lost or added since. Tables written without a count
    raise ``CheckFailed``, and so does a mismatch unless ``fail`` is off.
    """
    names = {"Customers": "customers", "Products": "products", "Orders": "orders"}
    expected = {label: recorded_rows(spark, f"{database}.{table}") for label, table in names.items()}
    unknown = [names[label] for label, rows in expected.items() if rows is None]
    if unknown:
        raise CheckFailed(f"no row count was stored with {', '.join(unknown)}")
    return check_row_counts(*(spark.table(f"{database}.{table}") for table in names.values()), expected, fail)


def check_order_chronology(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows dated before their customer registered (the same day is valid)."""
    return (
        orders.select("order_id", "customer_id", "order_date")
        .join(customers.select("customer_id", "registration_date"), "customer_id", "inner")
        .where(F.col("order_date") < F.col("registration_date"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "registration_date",
            F.datediff("registration_date", "order_date").alias("days_early"),
        )
    )


def check_order_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows whose amount is not exactly quantity times the current price."""
    expected = (F.col("quantity") * F.col("price")).cast("decimal(23,2)")
    return (
        orders.where(F.col("quantity").isNotNull() & F.col("total_amount").isNotNull())
        .select("order_id", "product_id", "quantity", "total_amount")
        .join(products.where(F.col("price").isNotNull()).select("product_id", "price"), "product_id", "inner")
        .withColumn("expected_amount", expected)
        .where(F.col("total_amount") != F.col("expected_amount"))
        .select(
            "order_id",
            "product_id",
            "quantity",
            "price",
            "total_amount",
            "expected_amount",
            (F.col("total_amount") - F.col("expected_amount")).cast("decimal(24,2)").alias("difference"),
        )
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Null or repeated key values: ``key_value, row_count, versions``.

    ``versions`` is the number of distinct whole rows holding the key, so 1
    means pure re-delivery. Both steps aggregate map-side first.
    """
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_version.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.col(key).cast("long").alias("key_value"), "row_count", "versions"
    )


def check_primary_keys(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Null or repeated primary keys of the three tables."""
    parts = [
        duplicate_keys(df, PRIMARY_KEYS[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in (("customers", customers), ("products", products), ("orders", orders))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_email_unique(customers: DataFrame) -> DataFrame:
    """Customers whose emails collide once case and accents are ignored.

    The group sizes come from an aggregate joined back on the key, rather than
    a window, so one very common key does not land in a single task. The keys
    are computed once (a Python step) and checkpointed for both uses.
    """
    keyed = checkpointed(
        customers.where(F.col("email").isNotNull()).select(
            email_key(F.col("email")).alias("email_key"), "customer_id", "email"
        )
    )
    sizes = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return keyed.join(sizes, "email_key", "inner").select("email_key", "customer_id", "email", "group_size")


def check_not_null(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Null count of every required column, zeros included: one scan per table."""
    parts = []
    for name, df in (("customers", customers), ("products", products), ("orders", orders)):
        cols = REQUIRED_COLUMNS[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
            ).alias("s")
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "s.column_name", "s.null_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def column_limit_violations(df: DataFrame, table: str) -> DataFrame:
    """Text over its declared length and money outside DECIMAL(10,2) in one table."""
    key = PRIMARY_KEYS[table]
    checks = []
    for column, limit in TEXT_LIMITS.get(table, {}).items():
        size = F.char_length(F.col(column))
        checks.append(
            F.when(size > limit, F.struct(F.lit(column).alias("column_name"), F.lit("too_long").alias("problem"), size.alias("size")))
        )
    for column in MONEY_COLUMNS.get(table, []):
        checks.append(
            F.when(
                F.abs(F.col(column)) >= MONEY_LIMIT,
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit("out_of_range").alias("problem"),
                    F.lit(None).cast("int").alias("size"),
                ),
            )
        )
    found = df.select(F.col(key).cast("long").alias("key_value"), F.explode(F.array(*checks)).alias("v")).where(
        F.col("v").isNotNull()
    )
    return (
        found.select(F.lit(table).alias("table_name"), "key_value", "v.column_name", "v.problem", "v.size")
        .dropDuplicates(["table_name", "key_value", "column_name"])
    )


def check_column_limits(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Declared length and money-range violations across the three tables."""
    parts = [
        column_limit_violations(df, name)
        for name, df in (("customers", customers), ("products", products), ("orders", orders))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_foreign_keys(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows naming a customer or product that does not exist (one row per column)."""
    no_customer = orders.where(F.col("customer_id").isNotNull()).join(
        customers.select("customer_id"), "customer_id", "left_anti"
    ).select("order_id", F.lit("customer_id").alias("column_name"), F.col("customer_id").alias("missing_id"))
    no_product = orders.where(F.col("product_id").isNotNull()).join(
        products.select("product_id"), "product_id", "left_anti"
    ).select("order_id", F.lit("product_id").alias("column_name"), F.col("product_id").alias("missing_id"))
    return no_customer.unionByName(no_product)
