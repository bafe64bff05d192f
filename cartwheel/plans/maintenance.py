"""Loading and changing the shop tables: seed, validated refresh, deletes,
signups, order versions, the incremental monthly table and exports.

Parquet files are never changed in place. Every job writes new folders,
checks them, and only then points the catalog tables at them
(``cartwheel.sources.catalog.switch_tables``). Rejected rows go to a
quarantine folder with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.calendar import month_label, month_start
from cartwheel.functions.text import email_key
from cartwheel.operators.lineage import checkpointed, stored
from cartwheel.operators.ranking import assign_consecutive_ids
from cartwheel.operators.versions import current_orders
from cartwheel.plans import reports
from cartwheel.plans.order_audit import audit_orders
from cartwheel.plans.quality import check_foreign_keys
from cartwheel.schema import MONEY, MONEY_LIMIT, ORDER_COLUMNS, RAW_ORDERS, SUM_MONEY, TEXT_LIMITS
from cartwheel.sources import seed
from cartwheel.sources.buckets import bucket_of, bucketing, create_bucketed_table, point_to_buckets, write_buckets
from cartwheel.sources.catalog import BUCKET, create_shop_database, ensure_database, switch_tables, write_counted, write_files
from cartwheel.sources.extracts import ShopTables



class ValidationFailed(RuntimeError):
    """New table content failed its checks; nothing was switched."""


def _too_long(table: str) -> F.Column:
    conds = [F.char_length(F.col(c)) > n for c, n in TEXT_LIMITS[table].items()]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _any_null(cols: Sequence[str]) -> F.Column:
    out = F.col(cols[0]).isNull()
    for c in cols[1:]:
        out = out | F.col(c).isNull()
    return out


# ---------------------------------------------------------------------------
# Seed
# ---------------------------------------------------------------------------


def seed_shop(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Recreates ``database`` and loads the seed rows, parents before orders.

    Omitted columns take their declared defaults (``created_at`` is the load
    time). Returns the order rows as read back from the orders table.
    """
    create_shop_database(spark, database, location)
    customers = seed.seed_customers(spark)
    products = seed.seed_products(spark)
    customers.createOrReplaceTempView("_seed_customers")
    spark.sql(
        f"INSERT INTO {database}.customers (customer_id, customer_name, email, country, registration_date) "
        "SELECT customer_id, customer_name, email, country, registration_date FROM _seed_customers"
    )
    products.createOrReplaceTempView("_seed_products")
    spark.sql(
        f"INSERT INTO {database}.products (product_id, product_name, category, price, stock_quantity) "
        "SELECT product_id, product_name, category, price, stock_quantity FROM _seed_products"
    )
    seed.seed_orders(spark, spark.table(f"{database}.products")).createOrReplaceTempView("_seed_orders")
    spark.sql(
        f"INSERT INTO {database}.orders (order_id, customer_id, product_id, order_date, quantity, total_amount) "
        "SELECT order_id, customer_id, product_id, order_date, quantity, total_amount FROM _seed_orders"
    )
    for view in ("_seed_customers", "_seed_products", "_seed_orders"):
        spark.catalog.dropTempView(view)
    return spark.read.parquet(f"{location}/orders").select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount"
    )


# ---------------------------------------------------------------------------
# Validated full refresh
# ---------------------------------------------------------------------------


def validate_customers(customers: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a loadable customer, else why it is rejected.

    Customers whose emails collide ignoring case and accents are all rejected.
    """
    keyed = stored(customers.withColumn("_email_key", email_key(F.col("email"))))
    shared = (
        keyed.where(F.col("_email_key").isNotNull())
        .groupBy("_email_key")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") > 1)
    )
    reason = (
        F.when(_any_null(["customer_id", "customer_name", "email", "registration_date"]), "missing_field")
        .when(_too_long("customers"), "too_long")
        .when(F.col("_holders").isNotNull(), "duplicate_email")
    )
    return keyed.join(shared, "_email_key", "left").withColumn("reason", reason).drop("_email_key", "_holders")


def validate_products(products: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a loadable product, else why it is rejected."""
    reason = (
        F.when(_any_null(["product_id", "product_name", "price"]), "missing_field")
        .when(_too_long("products"), "too_long")
        .when(F.abs(F.col("price")) >= MONEY_LIMIT, "out_of_range")
    )
    return products.withColumn("reason", reason)


def _bad_keys(table: DataFrame, key: str) -> int:
    """Number of null or repeated keys; only the keys are read."""
    held = table.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return held.where(F.col(key).isNull() | (F.col("_rows") > 1)).count()


@dataclass(frozen=True)
class LoadResult:
    """Counts per table and the folders written."""

    counts: DataFrame
    locations: dict[str, str]


def load_shop_tables(spark: SparkSession, raw: ShopTables, database: str, out_dir: str) -> LoadResult:
    """Validates the raw extracts and fully refreshes the three shop tables.

    Clean rows are written under ``out_dir`` with the declared types, rejected
    rows to ``out_dir/quarantine/<table>`` with a ``reason``. The new tables
    must have unique keys and valid references before the catalog tables of
    ``database`` are switched to them; otherwise ``ValidationFailed`` is raised
    and nothing changes. The same files always give the same tables.
    """
    locations = {t: f"{out_dir}/{t}" for t in ("customers", "products", "orders")}
    quarantine = {t: f"{out_dir}/quarantine/{t}" for t in locations}

    customers = stored(validate_customers(raw.customers))
    loaded = {"customers": write_counted(customers.where(F.col("reason").isNull()).drop("reason"), locations["customers"])}
    write_files(customers.where(F.col("reason").isNotNull()), quarantine["customers"])

    products = stored(validate_products(raw.products))
    loaded["products"] = write_counted(
        products.where(F.col("reason").isNull()).drop("reason").withColumn("price", F.col("price").cast(MONEY)),
        locations["products"],
    )
    write_files(products.where(F.col("reason").isNotNull()), quarantine["products"])

    loaded_c = spark.read.parquet(locations["customers"])
    loaded_p = spark.read.parquet(locations["products"])
    orders = stored(audit_orders(raw.orders, loaded_c, loaded_p))
    loaded["orders"] = write_counted(
        orders.where(F.col("cause") == "ok").drop("cause", "rows").withColumn("total_amount", F.col("total_amount").cast(MONEY)),
        locations["orders"],
    )
    rejected = orders.where(F.col("cause") != "ok").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    write_files(rejected.drop("rows", "_copy").withColumnRenamed("cause", "reason"), quarantine["orders"])

    loaded_o = spark.read.parquet(locations["orders"])
    problems = {
        "customers": _bad_keys(loaded_c, "customer_id"),
        "products": _bad_keys(loaded_p, "product_id"),
        "orders": _bad_keys(loaded_o, "order_id") + check_foreign_keys(loaded_o, loaded_c, loaded_p).count(),
    }
    bad = {t: n for t, n in problems.items() if n}
    if bad:
        raise ValidationFailed(f"new tables failed their checks: {bad}")
    ensure_database(spark, database)
    switch_tables(spark, {f"{database}.{t}": loc for t, loc in locations.items()}, {f"{database}.{t}": n for t, n in loaded.items()})

    read = {"customers": raw.customers.count(), "products": raw.products.count(), "orders": raw.orders.count()}
    counts = spark.createDataFrame(
        [(t, read[t], loaded[t], read[t] - loaded[t]) for t in ("customers", "products", "orders")],
        "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint",
    )
    return LoadResult(counts=counts, locations=locations)


# ---------------------------------------------------------------------------
# Deletes
# ---------------------------------------------------------------------------


def cascade_delete_customers(
    spark: SparkSession,
    requests: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    out_dir: str,
    tables: dict[str, str] | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Removes requested customers and all their order rows.

    Remaining rows are written to new folders. ``tables`` names the catalog
    tables that hold the rows (``{"customers": name, "orders": name}``); they
    change only after both writes succeed. The first delete deals the order
    table to ``buckets`` by customer. Later ones rewrite only the buckets in
    which a removed customer has orders. Order rows with a null customer stay.
    Returns rows before, removed and after per table.
    """
    ids = requests.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    locations = {"customers": f"{out_dir}/customers", "orders": f"{out_dir}/orders"}
    before = {"customers": customers.count(), "orders": orders.count()}
    write_files(customers.join(ids, "customer_id", "left_anti"), locations["customers"])
    after = {"customers": spark.read.parquet(locations["customers"]).count()}
    if tables is None:
        write_files(orders.join(ids, "customer_id", "left_anti"), locations["orders"])
        after["orders"] = spark.read.parquet(locations["orders"]).count()
    else:
        _delete_from_buckets(spark, tables["orders"], orders, ids, buckets, locations["orders"], {tables["customers"]: locations["customers"]})
        after["orders"] = spark.table(tables["orders"]).count()
    return spark.createDataFrame(
        [(t, before[t], before[t] - after[t], after[t]) for t in ("customers", "orders")],
        "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint",
    )


def _delete_from_buckets(
    spark: SparkSession, table: str, orders: DataFrame, ids: DataFrame, buckets: int, location: str, others: dict[str, str]
) -> None:
    """Takes the orders of customers ``ids`` out of a table bucketed by customer, and switches the ``others`` with it."""
    known = bucketing(spark, table)
    if known is None or known[0] != "customer_id":
        write_buckets(orders.join(ids, "customer_id", "left_anti"), "customer_id", buckets, location)
        switch_tables(spark, others)
        create_bucketed_table(spark, table, orders.schema, "customer_id", buckets, location)
        point_to_buckets(spark, table, location, range(buckets))
        return
    held = spark.table(table)
    asked = [r[0] for r in ids.select(bucket_of("customer_id", known[1])).distinct().collect()]
    touched = [r[0] for r in held.where(F.col(BUCKET).isin(asked)).join(ids, "customer_id", "left_semi").select(BUCKET).distinct().collect()]
    if touched:
        kept = held.where(F.col(BUCKET).isin(touched)).drop(BUCKET).join(ids, "customer_id", "left_anti")
        write_buckets(kept, "customer_id", known[1], location)
    switch_tables(spark, others)
    if touched:
        point_to_buckets(spark, table, location, touched)


def restrict_delete_products(
    spark: SparkSession,
    requests: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    out_dir: str,
    table: str | None = None,
) -> DataFrame:
    """Deletes requested products that no order row references.

    Each requested product is ``blocked`` (order rows still name it),
    ``deleted`` or ``not_found``. The catalogue without deleted products is
    written to a new folder and ``table`` is switched to it.
    """
    ids = requests.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    references = (
        orders.join(ids, "product_id", "left_semi").groupBy("product_id").agg(F.count(F.lit(1)).alias("order_rows"))
    )
    present = products.select("product_id").distinct().withColumn("_present", F.lit(True))
    outcome = checkpointed(
        ids.join(references, "product_id", "left")
        .join(present, "product_id", "left")
        .select(
            "product_id",
            F.coalesce(F.col("order_rows"), F.lit(0)).cast("long").alias("order_rows"),
            F.when(F.col("order_rows") > 0, "blocked")
            .when(F.col("_present"), "deleted")
            .otherwise("not_found")
            .alias("outcome"),
        )
    )
    deleted = outcome.where(F.col("outcome") == "deleted").select("product_id")
    location = f"{out_dir}/products"
    write_files(products.join(deleted, "product_id", "left_anti"), location)
    if table:
        switch_tables(spark, {table: location})
    return outcome


# ---------------------------------------------------------------------------
# Signups
# ---------------------------------------------------------------------------

SIGNUP_ORDER = ["submitted_at", "batch_id", "line_no"]


def classify_signups(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Status of every signup line and the new id of each added line.

    Lines are taken in (submitted_at, batch_id, line_no) order. Status is
    ``missing_field``, ``too_long``, ``existing_email`` (matches a customer),
    ``repeated_email`` (matches an earlier added line) or ``added``; emails
    match ignoring case and accents. Added lines get consecutive ids after
    the largest existing customer id. Columns: the signup columns, ``status``,
    ``customer_id``.
    """
    keyed = signups.withColumn("_key", email_key(F.col("email")))
    existing = customers.where(F.col("email").isNotNull()).select(email_key(F.col("email")).alias("_key")).distinct()
    existing = existing.withColumn("_existing", F.lit(True))
    limits = TEXT_LIMITS["customers"]
    too_long = (
        (F.char_length("customer_name") > limits["customer_name"])
        | (F.char_length("email") > limits["email"])
        | F.coalesce(F.char_length("country") > limits["country"], F.lit(False))
    )
    status = (
        F.when(_any_null(["customer_name", "email", "registration_date"]), "missing_field")
        .when(too_long, "too_long")
        .when(F.col("_existing"), "existing_email")
    )
    checked = checkpointed(keyed.join(existing, "_key", "left").withColumn("status", status).drop("_existing"))
    candidates = checked.where(F.col("status").isNull())
    first = candidates.groupBy("_key").agg(F.min(F.struct(*SIGNUP_ORDER)).alias("_first"))
    decided = candidates.join(first, "_key", "inner").withColumn(
        "status",
        F.when(F.struct(*SIGNUP_ORDER) == F.col("_first"), "added").otherwise("repeated_email"),
    ).drop("_first")
    max_id = customers.agg(F.max("customer_id")).first()[0] or 0
    added = assign_consecutive_ids(
        decided.where(F.col("status") == "added"), "customer_id", SIGNUP_ORDER, start=int(max_id) + 1
    )
    others = decided.where(F.col("status") != "added").withColumn("customer_id", F.lit(None).cast("long"))
    rejected = checked.where(F.col("status").isNotNull()).withColumn("customer_id", F.lit(None).cast("long"))
    return added.unionByName(others).unionByName(rejected).drop("_key")


def append_customer_signups(
    spark: SparkSession,
    signups: DataFrame,
    customers: DataFrame,
    customers_location: str,
    quarantine_location: str,
) -> DataFrame:
    """Appends accepted signups to the customer table folder and reports each line.

    Added customers keep name, email, country and registration date as given;
    ``created_at`` is the load time. Rejected lines go to the quarantine with
    their status. Returns ``batch_id, line_no, status, customer_id``.
    """
    lines = checkpointed(classify_signups(signups, customers))
    new_customers = lines.where(F.col("status") == "added").select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        "registration_date",
        F.current_timestamp().alias("created_at"),
    )
    new_customers.write.mode("append").parquet(customers_location)
    lines.where(F.col("status") != "added").write.mode("append").parquet(quarantine_location)
    return lines.select("batch_id", "line_no", "status", "customer_id")


# ---------------------------------------------------------------------------
# Order versions
# ---------------------------------------------------------------------------


def merge_into_orders_table(spark: SparkSession, table: str, incoming: DataFrame, out_dir: str, buckets: int = 64) -> DataFrame:
    """Merges ``incoming`` order rows into the catalog table of current order versions.

    The table holds the current version of each order id, in ``buckets`` by a
    hash of the id, and is created if missing. A merge reads only the buckets
    that the incoming ids fall in, reduces them with the incoming rows to one
    current version per id, writes these buckets under ``out_dir``, a new
    folder, and then points the table to them. Merging the same rows again, or
    slices in any order, gives the same table. Returns the table's rows.
    """
    known = bucketing(spark, table)
    if known is None:
        create_bucketed_table(spark, table, RAW_ORDERS, "order_id", buckets, f"{out_dir}/empty")
        known = ("order_id", buckets)
    rows = incoming.select(*ORDER_COLUMNS)
    touched = [r[0] for r in rows.select(bucket_of("order_id", known[1])).distinct().collect()]
    if touched:
        stored = spark.table(table).where(F.col(BUCKET).isin(touched)).select(*ORDER_COLUMNS)
        write_buckets(current_orders(rows.unionByName(stored)), "order_id", known[1], f"{out_dir}/merged")
        point_to_buckets(spark, table, f"{out_dir}/merged", touched)
    return spark.table(table).select(*ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# Incremental monthly revenue
# ---------------------------------------------------------------------------

MONTHLY_STATE = "revenue_month date, amount_sum decimal(38,2), amounts bigint, rows bigint, slices array<bigint>"


def monthly_delta(rows: DataFrame) -> DataFrame:
    """Per month of the dated rows: exact amount sum, non-null amounts and rows."""
    return (
        rows.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("revenue_month"))
        .agg(
            F.sum("total_amount").cast("decimal(38,2)").alias("amount_sum"),
            F.count("total_amount").alias("amounts"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def merge_monthly_slice(state: DataFrame, slice_rows: DataFrame, slice_id: int) -> DataFrame:
    """Adds one slice of order rows to the monthly state.

    Only months the slice touches change. Each month remembers the slices
    merged into it, so merging one again changes nothing, and slices may come
    in any order.
    """
    delta = monthly_delta(slice_rows).select(
        "revenue_month",
        F.col("amount_sum").alias("d_sum"),
        F.col("amounts").alias("d_amounts"),
        F.col("rows").alias("d_rows"),
    )
    joined = state.join(delta, "revenue_month", "full_outer")
    merged = F.coalesce(F.col("slices"), F.array().cast("array<bigint>"))
    apply = F.col("d_rows").isNotNull() & ~F.array_contains(merged, F.lit(slice_id).cast("long"))
    return joined.select(
        "revenue_month",
        F.when(apply, F.coalesce(F.col("amount_sum"), F.lit(0)) + F.coalesce(F.col("d_sum"), F.lit(0)))
        .otherwise(F.col("amount_sum"))
        .cast("decimal(38,2)")
        .alias("amount_sum"),
        F.when(apply, F.coalesce(F.col("amounts"), F.lit(0)) + F.col("d_amounts")).otherwise(F.col("amounts")).alias("amounts"),
        F.when(apply, F.coalesce(F.col("rows"), F.lit(0)) + F.col("d_rows")).otherwise(F.col("rows")).alias("rows"),
        F.when(apply, F.array_append(merged, F.lit(slice_id).cast("long"))).otherwise(merged).alias("slices"),
    ).where(F.col("rows").isNotNull())


def monthly_revenue_table(state: DataFrame) -> DataFrame:
    """The published monthly revenue table from the merge state."""
    return state.select(
        "revenue_month",
        month_label(F.col("revenue_month")).alias("month_year"),
        F.when(F.col("amounts") > 0, F.col("amount_sum")).cast(SUM_MONEY).alias("monthly_revenue"),
        F.col("rows").cast("long").alias("rows"),
    )


def incremental_monthly_revenue(
    spark: SparkSession, slices: Sequence[tuple[int, DataFrame]], table_dir: str, table: str | None = None
) -> DataFrame:
    """Merges slices of order rows, in arrival order, into a monthly table.

    ``slices`` pairs each slice's number with its rows. After each slice a new
    version of the small monthly table is written under ``table_dir`` and
    becomes current; the returned DataFrame is the final published table.

    ``table`` names a catalog table that keeps the state between runs: merging
    goes on from what it holds, and it is switched to each new version.
    """
    kept = table is not None and spark.catalog.tableExists(table)
    state = spark.table(table) if kept else spark.createDataFrame([], MONTHLY_STATE)
    for version, (slice_id, rows) in enumerate(slices):
        merged = merge_monthly_slice(state, rows, int(slice_id))
        location = f"{table_dir}/v{version:05d}"
        write_files(merged.coalesce(1), location)
        if table is not None:
            switch_tables(spark, {table: location})
        state = spark.read.schema(MONTHLY_STATE).parquet(location)
    return monthly_revenue_table(state)


# ---------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------


def export_mart_by_month(mart: DataFrame, location: str, writers: int | None = None) -> DataFrame:
    """Writes the mart partitioned by order month; undated rows get their own partition.

    Rows are range-partitioned on (order month, customer) before the write:
    the ranges come from a sample, so a busy month is split over several
    writers while each writer holds one or two months, which keeps both task
    sizes and the number of files bounded. Only partitions present in this
    run are replaced (dynamic partition overwrite). Returns rows and revenue
    per partition, read back from the folder.
    """
    spark = mart.sparkSession
    n = writers or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = mart.withColumn("order_month", month_start(F.col("order_date")))
    (
        dated.repartitionByRange(n, "order_month", "customer_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month")
        .parquet(location)
    )
    written = spark.read.parquet(location)
    return written.groupBy(F.col("order_month").cast("date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("order_total_value").cast(SUM_MONEY).alias("revenue"),
    )


def mart_for_export(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """The customer-order mart as exported."""
    return reports.customer_order_mart(customers, orders, as_of)
