"""The shop's core reports: revenue figures, churn, spending, growth, the mart.

Every report is a function from DataFrames to a DataFrame and does no I/O.
Reports that depend on the day take ``as_of`` (a date, an ISO string or a
column); ``None`` means today, evaluated when the plan runs.

Plan notes that hold throughout:

- Order rows are aggregated *before* they meet the customer table. Catalyst
  does not push an aggregate below a join, and doing it by hand turns a join of
  order rows into a join of one row per customer. Partial (map-side)
  aggregation also absorbs a customer holding a large share of all rows.
- Distinct order counts are two aggregations, first per (key, order_id) and
  then per key; both combine map-side, so no task sees all rows of a hot key.
- Money stays decimal; ratios use ``round_div`` (exact quotient, rounded once).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.calendar import as_date_column, month_label, month_start
from cartwheel.functions.money import round_div
from cartwheel.functions.status import ACTIVE, CHURNED, churn_status
from cartwheel.operators.ranking import global_rank
from cartwheel.schema import SUM_MONEY

AsOf = dt.date | str | Column | None


def _sum_money(col: str) -> Column:
    return F.sum(col).cast(SUM_MONEY)


# ---------------------------------------------------------------------------
# Customer-grain aggregates of order rows
# ---------------------------------------------------------------------------


def last_order_dates(orders: DataFrame) -> DataFrame:
    """``customer_id, last_order_date``: latest non-null order date per customer id."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Per non-null customer id: distinct orders, spend, amount rows, rows, dates.

    Columns: ``customer_id, total_orders, total_spent, amount_rows, order_rows,
    first_order_date, last_order_date``.
    """
    per_order = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(
            F.sum("total_amount").alias("spent"),
            F.count("total_amount").alias("amounts"),
            F.count(F.lit(1)).alias("rows"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        _sum_money("spent").alias("total_spent"),
        F.sum("amounts").alias("amount_rows"),
        F.sum("rows").alias("order_rows"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
    )


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def revenue_kpis(orders: DataFrame) -> DataFrame:
    """One row: distinct orders, revenue, revenue per order, mean per order row.

    The two averages agree only when every order has one row.
    """
    per_order = orders.groupBy("order_id").agg(
        F.sum("total_amount").alias("spent"),
        F.count("total_amount").alias("amounts"),
    )
    totals = per_order.agg(
        F.count("order_id").alias("total_orders"),
        _sum_money("spent").alias("total_revenue"),
        F.coalesce(F.sum("amounts"), F.lit(0)).alias("amount_rows"),
    )
    return totals.select(
        "total_orders",
        "total_revenue",
        round_div(F.col("total_revenue"), F.col("total_orders")).cast(SUM_MONEY).alias("average_order_value_aov"),
        round_div(F.col("total_revenue"), F.col("amount_rows")).cast(SUM_MONEY).alias("avg_amount_per_row"),
    )


def customer_last_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest order date of every customer; null for customers who never ordered."""
    return customers.select("customer_id").join(last_order_dates(orders), "customer_id", "left")


def customer_churn(
    customers: DataFrame,
    orders: DataFrame,
    as_of: AsOf = None,
    at_risk_days: int = 30,
    churn_days: int = 90,
) -> DataFrame:
    """Recency and Active / At Risk / Churned status of every customer.

    A customer without a dated order stays ``Active`` (both comparisons are
    unknown). Sorted by days since the last order, longest first, nulls last.
    """
    days = F.datediff(as_date_column(as_of), F.col("last_order_date"))
    return (
        customers.select("customer_id", "customer_name", "email")
        .join(last_order_dates(orders), "customer_id", "left")
        .withColumn("days_since_last_order", days)
        .withColumn(
            "customer_status",
            churn_status(F.col("days_since_last_order"), at_risk_days, churn_days, never_ordered=ACTIVE),
        )
        .orderBy(F.col("days_since_last_order").desc_nulls_last(), F.col("customer_id").asc())
    )


def customer_spending(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders, spend and per-row mean amount of every customer.

    No orders means ``total_orders`` 0 but null spend. ``avg_order_value`` is a
    mean per order row, despite its name.
    """
    totals = customer_order_totals(orders).select("customer_id", "total_orders", "total_spent", "amount_rows")
    return (
        customers.select("customer_id", "customer_name", "email")
        .join(totals, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "email",
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
            "total_spent",
            round_div(F.col("total_spent"), F.col("amount_rows")).cast(SUM_MONEY).alias("avg_order_value"),
        )
    )


def customer_spend_ranking(customers: DataFrame, orders: DataFrame, buckets: int | None = None) -> DataFrame:
    """Spend, dense spending rank over all customers, and rank as a percentile.

    ``percentile`` is ``100 * rank / customers``, rounded once to 2 places.
    """
    spend = customers.select("customer_id").join(
        customer_order_totals(orders).select("customer_id", "total_spent"), "customer_id", "left"
    )
    n_customers = customers.count()
    ranked = global_rank(spend, "total_spent", rank_col="spending_rank", descending=True, buckets=buckets)
    return ranked.select(
        "customer_id",
        "total_spent",
        "spending_rank",
        round_div(F.col("spending_rank") * F.lit(100), F.lit(n_customers)).alias("percentile"),
    )


def top_spenders(
    customers: DataFrame, orders: DataFrame, pct: int = 5, buckets: int | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Customers whose dense spending rank lies in the top ``pct`` percent.

    The test is ``round(100 * rank / customers, 2) <= pct`` over *all*
    customers, buyers or not, so ties can admit more than ``pct`` percent and
    fewer than ``100 / pct`` customers admit nobody. Sorted by spend, highest first.
    Only numbers are ranked; names and emails join what is left after the cut.
    ``totals`` are the ``customer_order_totals`` of ``orders``, where they are at hand.
    """
    totals = customer_order_totals(orders) if totals is None else totals
    totals = totals.select("customer_id", "total_orders", "total_spent", "amount_rows")
    spending = customers.select("customer_id").join(totals, "customer_id", "left")
    n_customers = customers.count()
    ranked = global_rank(spending, "total_spent", rank_col="spending_rank", descending=True, buckets=buckets)
    share = round_div(F.col("spending_rank") * F.lit(100), F.lit(n_customers))
    return (
        ranked.where(share <= F.lit(pct))
        .join(customers.select("customer_id", "customer_name", "email"), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "email",
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
            "total_spent",
            round_div(F.col("total_spent"), F.col("amount_rows")).cast(SUM_MONEY).alias("avg_order_value"),
            "spending_rank",
            F.lit(f"Top {pct}%").alias("segment"),
        )
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue of each calendar month that has dated order rows."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("revenue_month"))
        .agg(_sum_money("total_amount").alias("monthly_revenue"))
        .select("revenue_month", month_label(F.col("revenue_month")).alias("month_year"), "monthly_revenue")
    )


def mom_growth(orders: DataFrame) -> DataFrame:
    """Month-over-month revenue change against the previous month with orders.

    Gaps are not filled. ``trend`` tests the unrounded change: ``Growth`` when
    above zero, ``Decline`` otherwise (flat revenue, a zero or null month).
    The window runs over one row per month, so a single partition is fine.
    """
    monthly = monthly_revenue(orders)
    previous = F.lag("monthly_revenue").over(Window.orderBy("revenue_month"))
    change = F.col("monthly_revenue") - F.col("previous_month_revenue")
    growth = round_div(change * F.lit(100), F.col("previous_month_revenue"))
    prev = F.col("previous_month_revenue")
    rising = ((change > 0) & (prev > 0)) | ((change < 0) & (prev < 0))
    return (
        monthly.withColumn("previous_month_revenue", previous)
        .select(
            "revenue_month",
            "month_year",
            "monthly_revenue",
            "previous_month_revenue",
            growth.alias("mom_growth_percentage"),
            F.when(F.col("previous_month_revenue").isNull(), F.lit("First Month"))
            .when(F.coalesce(rising, F.lit(False)), F.lit("Growth"))
            .otherwise(F.lit("Decline"))
            .alias("trend"),
        )
        .orderBy("revenue_month")
        .drop("revenue_month")
    )


def table_row_counts(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Row count of each table, labelled Customers, Products and Orders."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count")
        for label, df in (("Customers", customers), ("Products", products), ("Orders", orders))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FIRST_ORDERS_SORT = ["order_date", "order_id", "product_id", "quantity", "total_amount", "customer_id"]


def first_orders(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest order rows of known customers, with the buyer's name.

    Sorted by date, then order id, product, quantity and amount, nulls first
    (the customer id last, so that only identical rows tie). Each task keeps
    only its own first ``n`` joined rows (``TakeOrderedAndProject``).
    """
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in FIRST_ORDERS_SORT]
    return (
        dated.join(customers.select("customer_id", "customer_name"), "customer_id")
        .orderBy(*order)
        .limit(n)
        .select(
            "order_id",
            "order_date",
            "customer_id",
            "customer_name",
            "product_id",
            "quantity",
            F.col("total_amount").alias("total_order_value"),
        )
    )


def customer_dimension(customers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One row per customer with last order date, recency, mart status and row count."""
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_rows"),
    )
    days = F.datediff(as_date_column(as_of), F.col("last_order_date"))
    return (
        customers.join(per_customer, "customer_id", "left")
        .withColumn("order_rows", F.coalesce(F.col("order_rows"), F.lit(0)))
        .withColumn("days_since_last_order", days)
        .withColumn("churn_status", churn_status(F.col("days_since_last_order"), never_ordered=CHURNED))
    )


MART_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "country",
    "registration_date",
    "order_id",
    "order_date",
    "product_id",
    "quantity",
    "order_total_value",
    "last_order_date",
    "days_since_last_order",
    "churn_status",
]


def customer_order_mart(customers: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Customer-by-order reporting rows with recency and churn status.

    One row per pair of a customer and one of its order rows, plus one row with
    null order columns per customer without order rows. Customers without a
    dated order are ``Churned``.

    Built as an inner join of order rows to the customer dimension (the side
    adaptive execution can split when one customer holds many rows) plus the
    customers without rows, rather than a left join from customers, whose
    skewed right side could not be split.
    """
    dim = customer_dimension(customers, orders, as_of)
    customer_cols = ["customer_id", "customer_name", "email", "country", "registration_date"]
    status_cols = ["last_order_date", "days_since_last_order", "churn_status"]
    order_rows = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        F.col("total_amount").alias("order_total_value"),
    )
    with_orders = dim.where(F.col("order_rows") > 0).select(*customer_cols, *status_cols).join(
        order_rows, "customer_id", "inner"
    )
    without_orders = dim.where(F.col("order_rows") == 0).select(
        *customer_cols,
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast(T.DecimalType(12, 2)).alias("order_total_value"),
        *status_cols,
    )
    return with_orders.select(*MART_COLUMNS).unionByName(without_orders.select(*MART_COLUMNS))


MART_VIEW_SQL = """
WITH per_customer AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_rows
    FROM {orders} WHERE customer_id IS NOT NULL GROUP BY customer_id
), dim AS (
    SELECT c.customer_id, c.customer_name, c.email, c.country, c.registration_date,
           p.last_order_date, coalesce(p.order_rows, 0) AS order_rows,
           datediff({as_of}, p.last_order_date) AS days_since_last_order
    FROM {customers} c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
), rows AS (
    SELECT d.customer_id, d.customer_name, d.email, d.country, d.registration_date,
           o.order_id, o.order_date, o.product_id, o.quantity, o.total_amount AS order_total_value,
           d.last_order_date, d.days_since_last_order
    FROM dim d JOIN {orders} o ON o.customer_id = d.customer_id
    WHERE d.order_rows > 0
    UNION ALL
    SELECT customer_id, customer_name, email, country, registration_date,
           CAST(NULL AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS BIGINT), CAST(NULL AS INT),
           CAST(NULL AS DECIMAL(12,2)), last_order_date, days_since_last_order
    FROM dim WHERE order_rows = 0
)
SELECT *,
       CASE WHEN days_since_last_order IS NULL THEN 'Churned'
            WHEN days_since_last_order > 90 THEN 'Churned'
            WHEN days_since_last_order > 30 THEN 'At Risk'
            ELSE 'Active' END AS churn_status
FROM rows
"""


def publish_mart_view(
    spark: SparkSession, view: str, customers_table: str, orders_table: str, day_table: str | None = None
) -> DataFrame:
    """Creates a persistent catalog view of the mart over catalog tables.

    Unlike a temporary view it outlives the session, so a BI tool reading the
    shared catalog sees it. At every read, recency is computed for the ``day``
    in the one-row table ``day_table``, or for today where none is named.
    """
    day = "current_date()" if day_table is None else f"(SELECT max(day) FROM {day_table})"
    body = MART_VIEW_SQL.format(orders=orders_table, customers=customers_table, as_of=day)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {body}")
    return spark.table(view)
