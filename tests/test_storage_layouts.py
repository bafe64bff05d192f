"""Results that must not depend on how tables are stored or in what order slices arrive."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from cartwheel.plans.maintenance import incremental_monthly_revenue
from cartwheel.schema import ORDER_COLUMNS
from cartwheel.sources.extracts import read_extract
from cartwheel.sources.layout import write_clustered_orders
from cartwheel.streaming import orders as streams


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    rows = read_extract(spark, sf0001, "shop_orders")
    rows.repartition(3).write.parquet(f"{tmp_path}/in/shop_orders.parquet")
    assert streams.ingest_orders(spark, f"{tmp_path}/in", f"{tmp_path}/work").count() == rows.count()


def test_late_by_a_fraction_of_a_second(spark, tmp_path):
    day = dt.date(2025, 3, 1)
    limit = dt.datetime(2025, 3, 8)
    schema = "order_id long, customer_id long, product_id long, order_date date, quantity int, total_amount decimal(12,2), created_at timestamp"
    made_up = [(1, 1, 1, day, 1, None, limit), (2, 1, 1, day, 1, None, limit + dt.timedelta(milliseconds=500))]
    spark.createDataFrame(made_up, schema).write.parquet(f"{tmp_path}/in/shop_orders.parquet")
    streams.daily_revenue_late_split(spark, f"{tmp_path}/in", f"{tmp_path}/work")
    assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/work/late").collect()] == [2]


def test_slices_in_any_order(spark, sf0001, tmp_path):
    rows = read_extract(spark, sf0001, "shop_orders")
    slices = [(k, rows.where(f"order_id % 3 = {k}")) for k in range(3)]
    merge = lambda some, name: sorted(map(tuple, incremental_monthly_revenue(spark, some, f"{tmp_path}/{name}").collect()), key=repr)
    assert merge(slices, "up") == merge([*slices[::-1], slices[1]], "down")


def test_clustered_files_are_sorted(spark, sf0001, tmp_path):
    orders = read_extract(spark, sf0001, "shop_orders").select(*ORDER_COLUMNS).where("order_date is not null and customer_id is not null")
    write_clustered_orders(spark, orders, "layout_test", "orders", f"{tmp_path}/orders", "v1", 3)
    files = glob.glob(f"{tmp_path}/orders/*/*.parquet")
    assert files
    for file in files:
        table = pq.ParquetFile(file).read(["customer_id", "order_date"]).to_pydict()
        keys = list(zip(table["customer_id"], table["order_date"], strict=True))
        assert keys == sorted(keys)
