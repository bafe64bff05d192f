-- Customer features as known on the first of each month, and whether an order follows within 90 days.
WITH snapshots AS (
    SELECT CAST(unnest(generate_series(DATE '2022-02-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS s
), rows AS (
    SELECT s, c.customer_id, c.registration_date, o.order_id, o.order_date, o.total_amount,
           coalesce(o.order_date < s AND (o.created_at IS NULL OR o.created_at < s), false) AS known
    FROM shop_customers c JOIN snapshots ON c.registration_date < s LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
)
SELECT s AS snapshot_date, customer_id, CAST(s - registration_date AS INTEGER) AS tenure_days,
       CAST(s - max(order_date) FILTER (WHERE known) AS INTEGER) AS days_since_last_order,
       count(DISTINCT order_id) FILTER (WHERE known AND order_date >= s - 90) AS orders_90d,
       count(DISTINCT order_id) FILTER (WHERE known) AS total_orders,
       CAST(sum(total_amount) FILTER (WHERE known) AS DECIMAL(22,2)) AS total_spent,
       coalesce(bool_or(order_date >= s AND order_date < s + 90), false) AS ordered_next_90d
FROM rows GROUP BY s, customer_id, registration_date
