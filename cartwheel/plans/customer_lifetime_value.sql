-- Orders of the last 365 days times the mean order value, in whole cents rounded half away from zero.
WITH totals AS (
    SELECT customer_id,
           count(DISTINCT order_id) FILTER (order_date >= DATE '2026-07-01' - 365 AND order_date < DATE '2026-07-01') AS recent,
           CAST(sum(total_amount) * 100 AS HUGEINT) AS cents,
           CAST(count(DISTINCT order_id) AS HUGEINT) AS orders
    FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, CAST(coalesce(recent, 0) AS BIGINT) AS orders_12m,
       CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) AS DECIMAL(30, 0)) * CAST(0.01 AS DECIMAL(2, 2)) AS mean_order_value,
       CAST(sign(cents) * ((2 * abs(cents) * recent + orders) // (2 * orders)) AS DECIMAL(30, 0)) * CAST(0.01 AS DECIMAL(2, 2)) AS projected_spend_12m
FROM shop_customers c LEFT JOIN totals t ON t.customer_id = c.customer_id
