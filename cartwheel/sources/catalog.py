"""Catalog tables for the shop: create, register, write and switch.

Spark's Parquet files are immutable, so a table is "replaced" by writing its
new content to a fresh folder and then pointing the catalog table at that
folder. Readers see either the old or the new content; the switch of several
tables happens only after all their writes have succeeded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.schema import CUSTOMERS_DDL, ORDERS_DDL, PRODUCTS_DDL
from cartwheel.session import workspace_root
from cartwheel.sources.extracts import extract_path

#: Partition column of tables that are changed bucket by bucket (``cartwheel.sources.buckets``).
BUCKET = "bucket"
ROWS_PROPERTY = "rows_written"

SHOP_DDL = {"customers": CUSTOMERS_DDL, "products": PRODUCTS_DDL, "orders": ORDERS_DDL}

# Catalog table name -> extract it is registered over.
EXTRACT_TABLES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "customer_signups": "customer_signups",
    "delete_requests": "delete_requests",
}


def ensure_database(spark: SparkSession, database: str) -> None:
    """Creates ``database`` if missing, with its folder in the shared workspace."""
    if not spark.catalog.databaseExists(database):
        location = f"{workspace_root(spark)}/cartwheel/catalog/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


class ManagedTableFound(RuntimeError):
    """A table whose files the catalog owns would have been dropped; nothing was dropped."""


def _require_external(spark: SparkSession, names: list[str]) -> None:
    managed = [n for n in names if spark.catalog.getTable(n).tableType == "MANAGED"]
    if managed:
        raise ManagedTableFound(f"refusing to drop managed tables {managed}: dropping them would delete their data")


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drops a catalog table that does not own its files; data files stay."""
    if spark.catalog.tableExists(name):
        _require_external(spark, [name])
        spark.sql(f"DROP TABLE {name}")


def create_shop_database(spark: SparkSession, database: str, location: str) -> None:
    """Drops and recreates ``database`` with empty customers, products and orders tables.

    The tables are external, each in its own folder under ``location``, with
    the declared column types and defaults (``stock_quantity`` 0 and
    ``created_at`` the load time). The old database may only hold external
    tables (and views), so dropping it removes catalog entries, never data.
    Some catalogs delete a database's folder when it is dropped, so the old
    database is first pointed at a new, empty folder of this run, and its
    original folder is left alone. The new database's folder is under ``location``.
    """
    if spark.catalog.databaseExists(database):
        tables = [t for t in spark.catalog.listTables(database) if not t.isTemporary]
        _require_external(spark, [f"{database}.{t.name}" for t in tables if t.tableType != "VIEW"])
        for t in tables:
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {database}.{t.name}")
        spark.sql(f"ALTER DATABASE {database} SET LOCATION '{location}/retired_catalog'")
        spark.sql(f"DROP DATABASE {database}")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}/catalog'")
    for table, ddl in SHOP_DDL.items():
        spark.sql(f"CREATE TABLE {database}.{table} ({ddl}) USING parquet LOCATION '{location}/{table}'")


def register_extracts(spark: SparkSession, tables_dir: str, database: str) -> None:
    """Registers the raw extracts of a folder as tables of ``database``, in place."""
    ensure_database(spark, database)
    for table, stem in EXTRACT_TABLES.items():
        drop_external_table(spark, f"{database}.{table}")
        spark.sql(f"CREATE TABLE {database}.{table} USING parquet LOCATION '{extract_path(tables_dir, stem)}'")


def shop_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table without the column that only says where its rows are kept."""
    return spark.table(name).drop(BUCKET)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds a catalog table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def write_files(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as Parquet to a new folder; fails if the folder exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def write_counted(df: DataFrame, location: str) -> int:
    """Writes ``df`` like ``write_files`` and returns how many rows went by, counted during the write."""
    seen = Observation()
    write_files(df.observe(seen, F.count(F.lit(1)).alias("rows")), location)
    return seen.get["rows"]


def recorded_rows(spark: SparkSession, name: str) -> int | None:
    """The row count stored with a table when it was last switched; None if it was switched without one."""
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == ROWS_PROPERTY).first()
    return int(found.value) if found else None


class ColumnsDiffer(RuntimeError):
    """New files don't have the columns of the table that they were meant for; nothing was switched."""


def _require_same_columns(spark: SparkSession, name: str, location: str) -> None:
    held, new = ({f.name: f.dataType.simpleString() for f in df.schema} for df in (shop_table(spark, name), spark.read.parquet(location)))
    if held != new:
        raise ColumnsDiffer(f"{name} has the columns {held}, but its new files have {new}")


def switch_tables(spark: SparkSession, locations: Mapping[str, str], rows: Mapping[str, int] | None = None) -> None:
    """Points each named table at its new folder (creating it, and its database, if missing).

    Existing tables keep their columns and types: if any of the new folders
    differs in them, ``ColumnsDiffer`` is raised before anything is switched. A
    bucketed table becomes a plain one. ``rows`` has row counts to store with
    the tables, for later checks.
    """
    for name, location in locations.items():
        if spark.catalog.tableExists(name):
            _require_same_columns(spark, name, location)
    for name, location in locations.items():
        if "." in name:
            ensure_database(spark, name.rsplit(".", 1)[0])
        if spark.catalog.tableExists(name) and BUCKET in spark.table(name).columns:
            drop_external_table(spark, name)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
        if rows and name in rows:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{ROWS_PROPERTY}' = '{rows[name]}')")
        else:
            spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{ROWS_PROPERTY}')")
