-- Days from registration to first order per registration month, with the
-- lower median taken at position ceil(buyers / 2).
WITH firsts AS (
    SELECT customer_id, min(order_date) AS first_order
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
), lags AS (
    SELECT date_trunc('month', c.registration_date) AS m, f.first_order - c.registration_date AS lag
    FROM shop_customers c LEFT JOIN firsts f ON c.customer_id = f.customer_id
    WHERE c.registration_date IS NOT NULL
), ordered AS (
    SELECT m, lag, row_number() OVER (PARTITION BY m ORDER BY lag) AS rn, count(*) OVER (PARTITION BY m) AS b
    FROM lags WHERE lag IS NOT NULL
), medians AS (
    SELECT m, lag AS median_lag FROM ordered WHERE rn = (b + 1) // 2
), summary AS (
    SELECT m, count(*) AS customers, count(lag) AS buyers,
           count(*) FILTER (WHERE lag BETWEEN 0 AND 30) AS within_30
    FROM lags GROUP BY m
)
SELECT CAST(s.m AS DATE) AS registration_month,
       CAST(s.customers AS BIGINT) AS customers,
       CAST(s.buyers AS BIGINT) AS buyers,
       CAST(md.median_lag AS INTEGER) AS median_lag_days,
       CAST(s.within_30 AS BIGINT) AS within_30_days
FROM summary s LEFT JOIN medians md ON s.m = md.m
