"""The literal seed rows of the shop: 8 customers, 8 products, 15 orders.

Ids are not part of the rows; they follow insertion order, as an
auto-increment key would assign them. Order amounts are not given either; they
are computed as quantity times the product's price when the orders are loaded.
Names and emails are invented placeholders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (name, email, country, registration date), in insertion order.
SEED_CUSTOMERS = [
    ("Avery Stone", "avery.stone@example.com", "USA", "2023-01-15"),
    ("Blake Moreau", "blake.moreau@example.com", "UK", "2023-02-20"),
    ("Carmen Ruiz", "carmen.ruiz@example.com", "Spain", "2023-03-10"),
    ("Dana Leclair", "dana.leclair@example.com", "Canada", "2023-04-05"),
    ("Eli Warren", "eli.warren@example.com", "Australia", "2023-05-12"),
    ("Farah Quinn", "farah.quinn@example.com", "USA", "2023-06-01"),
    ("Gus Halden", "gus.halden@example.com", "USA", "2024-01-15"),
    ("Hana Brook", "hana.brook@example.com", "UK", "2024-02-10"),
]

# (name, category, price, stock), in insertion order.
SEED_PRODUCTS = [
    ("Espresso Machine", "Electronics", "1299.99", 50),
    ("Kitchen Timer", "Electronics", "29.99", 200),
    ("Tea Towel", "Accessories", "12.99", 300),
    ("Stand Mixer", "Electronics", "399.99", 80),
    ("Carving Board", "Accessories", "89.99", 150),
    ("Milk Frother", "Electronics", "59.99", 120),
    ("Oven Glove", "Accessories", "19.99", 400),
    ("Recipe Book Holder", "Accessories", "39.99", 250),
]

# (customer id, product id, order date, quantity), in insertion order.
SEED_ORDERS = [
    (1, 1, "2024-01-10", 1),
    (1, 2, "2024-02-15", 2),
    (2, 4, "2024-01-20", 1),
    (2, 5, "2024-03-05", 1),
    (3, 1, "2024-02-01", 1),
    (3, 6, "2024-04-10", 2),
    (4, 3, "2024-01-15", 5),
    (4, 5, "2024-02-28", 1),
    (5, 2, "2024-03-12", 3),
    (5, 7, "2024-04-08", 2),
    (6, 1, "2024-01-05", 1),
    (6, 4, "2024-02-10", 1),
    (6, 6, "2024-03-22", 1),
    (7, 2, "2023-12-20", 1),
    (8, 5, "2023-10-15", 1),
]


def seed_customers(spark: SparkSession) -> DataFrame:
    """Seed customers with ids 1..8 in insertion order (no ``created_at``)."""
    rows = [(i, n, e, c, dt.date.fromisoformat(d)) for i, (n, e, c, d) in enumerate(SEED_CUSTOMERS, start=1)]
    return spark.createDataFrame(
        rows, "customer_id bigint, customer_name string, email string, country string, registration_date date"
    )


def seed_products(spark: SparkSession) -> DataFrame:
    """Seed products with ids 1..8 in insertion order (no ``created_at``)."""
    rows = [(i, n, c, Decimal(p), s) for i, (n, c, p, s) in enumerate(SEED_PRODUCTS, start=1)]
    return spark.createDataFrame(
        rows, "product_id bigint, product_name string, category string, price decimal(10,2), stock_quantity int"
    )


def seed_orders(spark: SparkSession, products: DataFrame) -> DataFrame:
    """Seed orders with ids 1..15; ``total_amount`` is quantity times the product's price."""
    rows = [(i, c, p, dt.date.fromisoformat(d), q) for i, (c, p, d, q) in enumerate(SEED_ORDERS, start=1)]
    orders = spark.createDataFrame(
        rows, "order_id bigint, customer_id bigint, product_id bigint, order_date date, quantity int"
    )
    return orders.join(products.select("product_id", "price"), "product_id", "inner").select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        (F.col("quantity") * F.col("price")).cast("decimal(10,2)").alias("total_amount"),
    )
