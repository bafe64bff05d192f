"""Physical layout of the orders table for lookups by customer, product and date.

The layout replaces three B-tree indexes:

- partitioned by order year, so date filters prune whole folders;
- range-clustered on (year, customer, order date) and sorted by customer and
  date within each file, so a customer's rows sit in few files whose min/max
  statistics let readers skip the rest, and date ranges skip row groups.
  The range bounds are taken over the date as well, so a customer holding a
  large share of the rows is spread over several files and writers instead
  of one (hash bucketing would put all of it in one bucket);
- a Parquet bloom filter on ``product_id``, so point lookups by product skip
  row groups that cannot hold it.

Each write goes to a new folder and a new versioned table; the public name is
a view that is switched to the new version in one catalog operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schema import ORDER_COLUMNS
from cartwheel.sources.catalog import ensure_database


def write_clustered_orders(
    spark: SparkSession,
    orders: DataFrame,
    database: str,
    name: str,
    location: str,
    version: str,
    files: int,
) -> DataFrame:
    """Writes ``orders`` in the clustered layout and publishes it as ``database.name``.

    ``files`` is the number of range partitions, about the number of files
    written. Returns the seven order columns read back through the published name.
    """
    ensure_database(spark, database)
    versioned = f"{database}.{name}_{version}"
    (
        orders.withColumn("order_year", F.year("order_date"))
        .repartitionByRange(files, "order_year", "customer_id", "order_date")
        .sortWithinPartitions("order_year", "customer_id", "order_date")
        .write.partitionBy("order_year")
        .option("parquet.bloom.filter.enabled#product_id", "true")
        .option("path", location)
        .saveAsTable(versioned)
    )
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {versioned}")
    return spark.table(f"{database}.{name}").select(*ORDER_COLUMNS)
