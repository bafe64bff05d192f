"""Jobs that load, change and export the shop tables.

Each run writes under a fresh folder of the shared workspace
(``spark.checkpoint.dir``) and registers its tables in the catalog database
named by ``spark.cartwheel.database`` (default ``shop``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.jobs import report_day
from cartwheel.plans import cleaning, maintenance, reports, star
from cartwheel.session import new_run_dir, parts_for_rows
from cartwheel.sources import jdbc
from cartwheel.sources.catalog import drop_external_table, register_extracts, shop_table, switch_tables, table_location, write_files
from cartwheel.sources.extracts import read_extract, read_shop
from cartwheel.sources.layout import write_clustered_orders as write_clustered

DATABASE_KEY = "spark.cartwheel.database"

# Target rows per written file (about 250 MB of order rows).
ROWS_PER_FILE = 5_000_000


def shop_database(spark: SparkSession) -> str:
    """Catalog database the jobs maintain."""
    return spark.conf.get(DATABASE_KEY, "shop")


def extract_database(spark: SparkSession) -> str:
    """Catalog database for the extracts as delivered, apart from the maintained tables."""
    return f"{shop_database(spark)}_extracts"


def seed_fixture_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the shop database's content with the literal seed rows.

    The extracts are first registered as the database's current tables; the
    seed load then drops and recreates the database, discarding them.
    """
    database = shop_database(spark)
    register_extracts(spark, tables_dir, database)
    return maintenance.seed_shop(spark, database, new_run_dir(spark, "seed"))


def load_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated full refresh of the three shop tables from the raw extracts."""
    result = maintenance.load_shop_tables(
        spark, read_shop(spark, tables_dir), shop_database(spark), new_run_dir(spark, "load")
    )
    return result.counts


def _database_to_change(spark: SparkSession, tables_dir: str, database: str | None) -> str:
    """The named database, or the extracts' own one with the tables as delivered."""
    if database is None:
        database = extract_database(spark)
        register_extracts(spark, tables_dir, database)
    return database


def cascade_delete_customers(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Applies the folder's customer delete requests to the customer and order tables of ``database``.

    Without one, the extracts are registered in a database of their own and
    changed there; their files stay as they are.
    """
    database = _database_to_change(spark, tables_dir, database)
    return maintenance.cascade_delete_customers(
        spark,
        read_extract(spark, tables_dir, "delete_requests"),
        spark.table(f"{database}.customers"),
        orders := shop_table(spark, f"{database}.orders"),
        new_run_dir(spark, "cascade_delete"),
        tables={"customers": f"{database}.customers", "orders": f"{database}.orders"},
        buckets=max(16, parts_for_rows(orders.count(), ROWS_PER_FILE)),
    )


def restrict_delete_products(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Applies product delete requests, refusing products still ordered, to ``database`` or a registered copy of the extracts."""
    database = _database_to_change(spark, tables_dir, database)
    return maintenance.restrict_delete_products(
        spark,
        read_extract(spark, tables_dir, "delete_requests"),
        spark.table(f"{database}.products"),
        spark.table(f"{database}.orders"),
        new_run_dir(spark, "restrict_delete"),
        table=f"{database}.products",
    )


def append_customer_signups(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Merges the uploaded signups into the customer table of ``database``, or into a copy of the customer extract."""
    run = new_run_dir(spark, "signups")
    if database is None:
        database, customers_location = extract_database(spark), f"{run}/customers"
        write_files(read_extract(spark, tables_dir, "shop_customers"), customers_location)
    else:
        customers_location = table_location(spark, f"{database}.customers")
    outcome = maintenance.append_customer_signups(
        spark,
        read_extract(spark, tables_dir, "customer_signups"),
        spark.read.parquet(customers_location),
        customers_location,
        f"{run}/quarantine",
    )
    switch_tables(spark, {f"{database}.customers": customers_location})
    return outcome


def standardise_labels(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Gives countries and categories one spelling each, in ``database`` or a registered copy of the extracts."""
    database = _database_to_change(spark, tables_dir, database)
    tables = {table: f"{database}.{table}" for table in ("customers", "products")}
    return cleaning.standardise_labels(spark, *map(spark.table, tables.values()), new_run_dir(spark, "labels"), tables)


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Merges accounts that share an email, in ``database`` or a registered copy of the extracts."""
    database = _database_to_change(spark, tables_dir, database)
    tables = {table: f"{database}.{table}" for table in ("customers", "orders")}
    return cleaning.merge_duplicate_accounts(spark, *(shop_table(spark, name) for name in tables.values()), new_run_dir(spark, "accounts"), tables)


def upsert_order_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merges the raw order rows into ``table``, which holds the current version of each order.

    Without one, the run starts the table ``orders_current`` anew, with about
    five million rows per bucket.
    """
    incoming, run = read_extract(spark, tables_dir, "shop_orders"), new_run_dir(spark, "order_versions")
    if table is None:
        table = f"{shop_database(spark)}.orders_current"
        drop_external_table(spark, table)
    return maintenance.merge_into_orders_table(spark, table, incoming, run, max(16, parts_for_rows(incoming.count(), ROWS_PER_FILE)))


def incremental_monthly_revenue(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Builds the monthly revenue table slice by slice in arrival order.

    Rows are sliced by the calendar year of their arrival time (rows without
    one come first) and staged once, partitioned by slice, so each merge reads
    only its own slice. Rows arriving late for an earlier year's months update
    those months when their slice is merged. With ``table``, the name of a
    catalog table, slices merged by earlier runs are kept there and not merged
    again; without it, every run starts anew.
    """
    run = new_run_dir(spark, "monthly_revenue")
    orders = read_extract(spark, tables_dir, "shop_orders")
    staged = orders.withColumn("arrival_slice", F.coalesce(F.year("created_at"), F.lit(0)))
    # Range-partitioned on the slice first, so each writer holds one or two
    # slices and the staged folder gets a few files per slice, not one per task.
    writers = parts_for_rows(orders.count(), ROWS_PER_FILE)
    write_files(
        staged.repartitionByRange(writers, "arrival_slice", "order_id"), f"{run}/staged", partition_by=["arrival_slice"]
    )
    stage = spark.read.parquet(f"{run}/staged")
    slice_ids = sorted(r[0] for r in stage.select("arrival_slice").distinct().collect())
    slices = [(s, stage.where(F.col("arrival_slice") == s).drop("arrival_slice")) for s in slice_ids]
    return maintenance.incremental_monthly_revenue(spark, slices, f"{run}/table", table)


def mart_export_by_month(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Exports the customer-order mart partitioned by order month.

    The mart has at most one row per order row plus one per customer, which
    sizes the number of writers at about five million rows each. Exports to
    the same ``location`` replace the months that they hold; without one, the
    run writes to a folder of its own.
    """
    shop = read_shop(spark, tables_dir)
    mart = reports.customer_order_mart(shop.customers, shop.orders, report_day(spark))
    writers = parts_for_rows(shop.orders.count() + shop.customers.count(), ROWS_PER_FILE)
    return maintenance.export_mart_by_month(mart, location or f"{new_run_dir(spark, 'mart_export')}/mart", writers)


def write_clustered_orders(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """Writes the orders in the clustered layout (about five million rows per file) and reads them back."""
    orders = read_extract(spark, tables_dir, "shop_orders")
    n = files or parts_for_rows(orders.count(), ROWS_PER_FILE)
    return write_clustered(
        spark,
        orders,
        shop_database(spark),
        "orders_clustered",
        f"{new_run_dir(spark, 'clustered')}/orders",
        uuid.uuid4().hex[:12],
        n,
    )


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the dashboard's star schema and reads revenue by month, country and category through it."""
    shop = read_shop(spark, tables_dir)
    files = parts_for_rows(shop.orders.count(), ROWS_PER_FILE)
    built = star.build_star_schema(spark, shop.customers, shop.products, shop.orders, new_run_dir(spark, "star"), files, shop_database(spark))
    return star.revenue_by_month_country_category(built)


JDBC_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}
JDBC_ROWS_PER_READ = 200_000


def jdbc_export_shop_tables(
    spark: SparkSession, tables_dir: str, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Copies the three shop tables to a database over JDBC and reads them back.

    Without ``url`` an in-memory Derby database inside this process is used,
    which only works when Spark runs in local mode; every run replaces the
    same three tables in it.
    """
    if url is None:
        url = "jdbc:derby:memory:cartwheel_shop;create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    shop = read_shop(spark, tables_dir)
    rows = []
    for table, df in (("customers", shop.customers), ("products", shop.products), ("orders", shop.orders)):
        target = f"SHOP_{table.upper()}"
        written = df.count()
        jdbc.jdbc_write(df, url, target, properties)
        cuts = jdbc.key_cuts(df, JDBC_KEYS[table], parts_for_rows(written, JDBC_ROWS_PER_READ))
        back = jdbc.jdbc_read(spark, url, target, JDBC_KEYS[table], cuts, properties)
        rows.append((table, written, back.count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint")
