"""Tables that are changed bucket by bucket.

Rows are dealt to buckets by a hash of a key, and every bucket is a partition
that the catalog finds in a folder of its own. A change writes new folders for
the buckets it touches and points their partitions there. All other buckets stay
where they are, so the cost follows the change and not the table, and a change
that fails while writing leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.catalog import BUCKET, drop_external_table, ensure_database


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row; rows without a key share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucketing(spark: SparkSession, name: str) -> tuple[str, int] | None:
    """Key and number of buckets of a table; None for other tables and missing ones."""
    if not spark.catalog.tableExists(name):
        return None
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return (properties["bucket_key"], int(properties["buckets"])) if "buckets" in properties else None


def create_bucketed_table(spark: SparkSession, name: str, schema: T.StructType, key: str, buckets: int, location: str) -> None:
    """An empty table, in place of an external one of that name, whose files stay."""
    if "." in name:
        ensure_database(spark, name.rsplit(".", 1)[0])
    drop_external_table(spark, name)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema if f.name != BUCKET)
    spark.sql(
        f"CREATE TABLE {name} ({columns}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) "
        f"LOCATION '{location}' TBLPROPERTIES ('bucket_key' = '{key}', 'buckets' = '{buckets}')"
    )


def write_buckets(rows: DataFrame, key: str, buckets: int, location: str) -> None:
    """Write rows to a new folder, a sub-folder per bucket. A key with very many rows is spread over several files."""
    dealt = rows.withColumn(BUCKET, bucket_of(key, buckets))
    dealt.repartitionByRange(BUCKET, *[F.col(c) for c in dict.fromkeys([key, "order_id"]) if c in rows.columns]).write.partitionBy(BUCKET).parquet(location)


def point_to_buckets(spark: SparkSession, name: str, location: str, touched: Iterable[int]) -> None:
    """Make the folders under ``location`` the content of the ``touched`` buckets; those without a folder become empty."""
    filled = {r[0] for r in spark.read.schema(f"{BUCKET} int").parquet(location).distinct().collect()}
    for bucket in sorted(touched):
        part = f"PARTITION ({BUCKET} = {bucket})"
        if bucket in filled:
            folder = f"{location}/{BUCKET}={bucket}"
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
    spark.catalog.refreshTable(name)
