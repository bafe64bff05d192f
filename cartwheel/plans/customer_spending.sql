-- Distinct orders, exact spend and per-row mean amount of every customer.
WITH per_order AS (
    SELECT customer_id, order_id, sum(total_amount) AS spent, count(total_amount) AS amounts
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, order_id
), totals AS (
    SELECT customer_id, count(order_id) AS total_orders, sum(spent) AS total_spent, sum(amounts) AS amount_rows
    FROM per_order
    GROUP BY customer_id
), joined AS (
    SELECT c.customer_id, c.customer_name, c.email,
           coalesce(t.total_orders, 0) AS total_orders, t.total_spent, t.amount_rows,
           CAST(t.total_spent * 100 AS HUGEINT) AS n
    FROM shop_customers c
    LEFT JOIN totals t ON c.customer_id = t.customer_id
)
SELECT customer_id, customer_name, email,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_spent AS DECIMAL(22,2)) AS total_spent,
       CAST(CAST(sign(n) * ((2 * abs(n) + amount_rows) // (2 * NULLIF(amount_rows, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS avg_order_value
FROM joined
