-- Silences between a customer's order days that ended after each number of days, and the share that lasts longer.
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM shop_orders
    WHERE order_date <= DATE '2026-07-01' AND customer_id IN (SELECT customer_id FROM shop_customers)
), silences AS (
    SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS ended FROM days
), lengths AS (
    SELECT coalesce(ended, DATE '2026-07-01') - order_date AS len, ended IS NOT NULL AS back FROM silences
), ends AS (
    SELECT len, count(*) AS returned FROM lengths WHERE back GROUP BY len
), risks AS (
    SELECT e.len, e.returned, count(*) AS silences FROM ends e JOIN lengths l ON l.len >= e.len GROUP BY ALL
)
SELECT CAST(len AS INTEGER) AS silent_days, silences, returned,
       product(1 - CAST(returned AS DOUBLE) / silences) OVER (ORDER BY len) AS still_silent
FROM risks
