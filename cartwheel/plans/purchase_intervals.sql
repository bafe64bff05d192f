-- Mean and largest gap between successive distinct order days per customer.
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days
), per_customer AS (
    SELECT customer_id, count(*) AS order_days, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date, max(gap) AS max_gap
    FROM gaps GROUP BY customer_id HAVING count(*) >= 2
)
SELECT customer_id, CAST(order_days AS BIGINT) AS order_days, first_order_date, last_order_date,
       CAST(CAST((2 * CAST(last_order_date - first_order_date AS HUGEINT) * 100 + (order_days - 1)) // (2 * (order_days - 1)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS mean_gap_days,
       CAST(max_gap AS INTEGER) AS max_gap_days
FROM per_customer
