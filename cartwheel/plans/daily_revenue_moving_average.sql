-- Revenue and distinct orders on every calendar day between the first and
-- last order date, with the trailing seven-day mean rounded once.
WITH per_order AS (
    SELECT order_date, order_id, sum(total_amount) AS spent
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
), daily AS (
    SELECT order_date, sum(spent) AS revenue, count(order_id) AS orders FROM per_order GROUP BY 1
), calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM daily
), filled AS (
    SELECT c.order_date, coalesce(d.revenue, 0) AS revenue, coalesce(d.orders, 0) AS orders
    FROM calendar c LEFT JOIN daily d ON c.order_date = d.order_date
), windowed AS (
    SELECT *, CAST(sum(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS n
    FROM filled
)
SELECT order_date, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(CAST(sign(n) * ((2 * abs(n) + 7) // 14) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS revenue_7d_avg
FROM windowed
