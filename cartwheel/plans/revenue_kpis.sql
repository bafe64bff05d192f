-- Headline figures: distinct orders, revenue, and the two averages rounded
-- once, half away from zero, with integer arithmetic on cents.
WITH per_order AS (
    SELECT order_id, sum(total_amount) AS spent, count(total_amount) AS amounts
    FROM shop_orders
    GROUP BY order_id
), totals AS (
    SELECT count(order_id) AS total_orders,
           sum(spent) AS total_revenue,
           coalesce(sum(amounts), 0) AS amount_rows
    FROM per_order
), cents AS (
    SELECT *, CAST(total_revenue * 100 AS HUGEINT) AS n FROM totals
)
SELECT CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST(sign(n) * ((2 * abs(n) + total_orders) // (2 * NULLIF(total_orders, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS average_order_value_aov,
       CAST(CAST(sign(n) * ((2 * abs(n) + amount_rows) // (2 * NULLIF(amount_rows, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS avg_amount_per_row
FROM cents
