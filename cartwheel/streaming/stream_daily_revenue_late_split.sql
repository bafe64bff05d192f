-- Revenue and rows per order day of the rows arriving at most 168 hours
-- after the start of their order day (UTC).
SELECT order_date,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS rows
FROM shop_orders
WHERE order_date IS NOT NULL AND created_at IS NOT NULL
  AND epoch(created_at) <= epoch(CAST(order_date AS TIMESTAMP)) + 168 * 3600
GROUP BY order_date
