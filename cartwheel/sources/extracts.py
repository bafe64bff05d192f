"""Reading the raw shop extracts under their declared schemas.

Each extract is one Parquet table named ``<name>.parquet`` inside a folder.
Reading with an explicit schema (never inference) keeps the types stable and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import EXTRACTS


def extract_path(tables_dir: str, name: str) -> str:
    """Path of one extract inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One extract, read under its declared schema."""
    return spark.read.schema(EXTRACTS[name]).parquet(extract_path(tables_dir, name))


@dataclass(frozen=True)
class ShopTables:
    """The three shop tables as DataFrames."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def read_shop(spark: SparkSession, tables_dir: str) -> ShopTables:
    """Customers, products and orders from a folder of extracts."""
    return ShopTables(
        customers=read_extract(spark, tables_dir, "shop_customers"),
        products=read_extract(spark, tables_dir, "shop_products"),
        orders=read_extract(spark, tables_dir, "shop_orders"),
    )
