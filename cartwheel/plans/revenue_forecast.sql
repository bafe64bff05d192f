-- Least-squares linear trend of monthly revenue per country (empty months 0)
-- and its value for the three months after the table's last month.
WITH last AS (
    SELECT max(date_trunc('month', order_date)) AS last_month FROM shop_orders WHERE order_date IS NOT NULL
), monthly AS (
    SELECT c.country, date_trunc('month', o.order_date) AS m, CAST(sum(o.total_amount) AS DOUBLE) AS y
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL AND o.total_amount IS NOT NULL
    GROUP BY 1, 2
), indexed AS (
    SELECT m.country, m.y,
           CAST(date_diff('month', min(m.m) OVER (PARTITION BY m.country), m.m) AS DOUBLE) AS t,
           CAST(date_diff('month', min(m.m) OVER (PARTITION BY m.country), l.last_month) AS DOUBLE) AS big_t,
           l.last_month
    FROM monthly m, last l
), sums AS (
    SELECT country, any_value(big_t) AS big_t, any_value(last_month) AS last_month, sum(y) AS sy, sum(t * y) AS sty
    FROM indexed GROUP BY country
), fit AS (
    SELECT *, big_t + 1 AS n, big_t * (big_t + 1) / 2 AS st, big_t * (big_t + 1) * (2 * big_t + 1) / 6 AS stt FROM sums
), coef AS (
    SELECT country, last_month, big_t,
           CASE WHEN big_t = 0 THEN 0.0 ELSE (n * sty - st * sy) / (n * stt - st * st) END AS b, sy, st, n
    FROM fit
), horizons AS (
    SELECT unnest([1, 2, 3]) AS h
)
SELECT country, CAST(last_month + to_months(h) AS DATE) AS forecast_month,
       (sy - b * st) / n + b * (big_t + h) AS forecast
FROM coef, horizons
