"""Cleaning the shop tables: one spelling per label, one account per email.

Each function writes the changed tables to new folders and returns a report.
Where the names of catalog tables are given, they are switched to the new
folders after all writes have succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import email_key
from cartwheel.operators.lineage import checkpointed
from cartwheel.sources.catalog import switch_tables, write_files


def label_standards(rows: DataFrame, column: str) -> DataFrame:
    """``stored_value, standard_value, rows`` for every distinct non-null value of ``column``.

    Values that differ only in letter case or outer spaces share the spelling,
    without outer spaces, that most rows have; ties go to the first in binary order.
    """
    stored = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value")).agg(F.count(F.lit(1)).alias("rows"))
    spelled = stored.withColumn("_spelling", F.trim("stored_value")).withColumn("_label", F.lower("_spelling"))
    standard = (
        spelled.groupBy("_label", "_spelling")
        .agg(F.sum("rows").alias("_rows"))
        .groupBy("_label")
        .agg(F.min(F.struct(-F.col("_rows"), "_spelling")).getField("_spelling").alias("standard_value"))
    )
    return spelled.join(standard, "_label").select("stored_value", "standard_value", "rows")


def standardise_labels(
    spark: SparkSession, customers: DataFrame, products: DataFrame, out_dir: str, tables: dict[str, str] | None = None
) -> DataFrame:
    """Writes customers with standard countries and products with standard categories.

    Returns ``column_name, stored_value, standard_value, rows``. Nulls stay null.
    """
    reports, locations = [], {}
    for table, rows, column in (("customers", customers, "country"), ("products", products, "category")):
        standards = checkpointed(label_standards(rows, column))
        names = standards.select(F.col("stored_value").alias(column), "standard_value")
        changed = rows.join(names, column, "left").withColumn(column, F.col("standard_value")).select(rows.columns)
        locations[table] = f"{out_dir}/{table}"
        write_files(changed, locations[table])
        reports.append(standards.select(F.lit(column).alias("column_name"), "*"))
    if tables:
        switch_tables(spark, {tables[t]: locations[t] for t in tables})
    return reports[0].unionByName(reports[1])


def merge_duplicate_accounts(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, out_dir: str, tables: dict[str, str] | None = None
) -> DataFrame:
    """Merges accounts whose emails match ignoring case and accents, and moves their order rows.

    The account with the smallest id survives unchanged. Returns
    ``customer_id, surviving_customer_id, order_rows`` per merged account.
    """
    keyed = checkpointed(customers.where(F.col("email").isNotNull()).select("customer_id", email_key(F.col("email")).alias("_key")))
    survivors = keyed.groupBy("_key").agg(F.min("customer_id").alias("surviving_customer_id"), F.count(F.lit(1)).alias("_accounts"))
    merged = checkpointed(
        keyed.join(survivors.where(F.col("_accounts") > 1), "_key")
        .where(F.col("customer_id") != F.col("surviving_customer_id"))
        .select("customer_id", "surviving_customer_id")
    )
    moved = orders.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("surviving_customer_id", "customer_id"))
    locations = {"customers": f"{out_dir}/customers", "orders": f"{out_dir}/orders"}
    write_files(customers.join(merged, "customer_id", "left_anti").select(customers.columns), locations["customers"])
    write_files(moved.select(orders.columns), locations["orders"])
    counts = orders.join(merged, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_rows"))
    report = checkpointed(merged.join(counts, "customer_id", "left").fillna(0, ["order_rows"]))
    if tables:
        switch_tables(spark, {tables[t]: locations[t] for t in tables})
    return report
