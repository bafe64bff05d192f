"""Declared schemas of the shop tables and the limits they impose.

Two schema families exist:

- the raw extracts as they arrive (money as ``decimal(12,2)``, so values wider
  than the declared ``DECIMAL(10,2)`` are visible and can be rejected), and
- the declared shop tables, whose money columns are ``decimal(10,2)``.

Spark's Parquet tables do not enforce keys, ``NOT NULL`` or text lengths, so the
constraints are kept here as data and enforced by the checks in
``cartwheel.plans.quality`` and the loader in ``cartwheel.plans.maintenance``.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_MONEY = T.DecimalType(12, 2)
MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(22, 2)

# Largest absolute amount plus one cent that DECIMAL(10,2) cannot hold.
MONEY_LIMIT = 100_000_000


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _struct([
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("email", T.StringType()),
    ("country", T.StringType()),
    ("registration_date", T.DateType()),
    ("created_at", T.TimestampType()),
])

RAW_PRODUCTS = _struct([
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("price", RAW_MONEY),
    ("stock_quantity", T.IntegerType()),
    ("created_at", T.TimestampType()),
])

RAW_ORDERS = _struct([
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("order_date", T.DateType()),
    ("quantity", T.IntegerType()),
    ("total_amount", RAW_MONEY),
    ("created_at", T.TimestampType()),
])

RAW_SIGNUPS = _struct([
    ("batch_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("customer_name", T.StringType()),
    ("email", T.StringType()),
    ("country", T.StringType()),
    ("registration_date", T.DateType()),
    ("submitted_at", T.TimestampType()),
])

RAW_DELETE_REQUESTS = _struct([
    ("request_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("reason", T.StringType()),
    ("requested_at", T.TimestampType()),
])

# Extract file stem -> schema it is read under.
EXTRACTS: dict[str, T.StructType] = {
    "shop_customers": RAW_CUSTOMERS,
    "shop_products": RAW_PRODUCTS,
    "shop_orders": RAW_ORDERS,
    "customer_signups": RAW_SIGNUPS,
    "delete_requests": RAW_DELETE_REQUESTS,
}

# DDL of the declared shop tables, with defaults for omitted columns.
CUSTOMERS_DDL = """
    customer_id BIGINT NOT NULL,
    customer_name VARCHAR(100) NOT NULL,
    email VARCHAR(100) NOT NULL,
    country VARCHAR(50),
    registration_date DATE NOT NULL,
    created_at TIMESTAMP DEFAULT current_timestamp()
"""

PRODUCTS_DDL = """
    product_id BIGINT NOT NULL,
    product_name VARCHAR(150) NOT NULL,
    category VARCHAR(100),
    price DECIMAL(10,2) NOT NULL,
    stock_quantity INT DEFAULT 0,
    created_at TIMESTAMP DEFAULT current_timestamp()
"""

ORDERS_DDL = """
    order_id BIGINT NOT NULL,
    customer_id BIGINT NOT NULL,
    product_id BIGINT NOT NULL,
    order_date DATE NOT NULL,
    quantity INT NOT NULL,
    total_amount DECIMAL(10,2) NOT NULL,
    created_at TIMESTAMP DEFAULT current_timestamp()
"""

# Declared primary keys.
PRIMARY_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}

# Columns declared NOT NULL, per table, in declaration order.
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "customer_name", "email", "registration_date"],
    "products": ["product_id", "product_name", "price"],
    "orders": ["order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount"],
}

# Declared VARCHAR lengths, in characters.
TEXT_LIMITS = {
    "customers": {"customer_name": 100, "email": 100, "country": 50},
    "products": {"product_name": 150, "category": 100},
}

# Money columns declared DECIMAL(10,2).
MONEY_COLUMNS = {"products": ["price"], "orders": ["total_amount"]}

ORDER_COLUMNS = [f.name for f in RAW_ORDERS.fields]
CUSTOMER_COLUMNS = [f.name for f in RAW_CUSTOMERS.fields]
PRODUCT_COLUMNS = [f.name for f in RAW_PRODUCTS.fields]
