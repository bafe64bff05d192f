-- Share of each month's buyers who had bought in an earlier month.
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS om
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), flagged AS (
    SELECT *, min(om) OVER (PARTITION BY customer_id) AS first_month FROM months
), counts AS (
    SELECT om, count(*) AS buyers, count(*) FILTER (WHERE om > first_month) AS returning_buyers
    FROM flagged GROUP BY om
)
SELECT CAST(om AS DATE) AS order_month, CAST(buyers AS BIGINT) AS buyers,
       CAST(returning_buyers AS BIGINT) AS returning_buyers,
       CAST(CAST((2 * CAST(returning_buyers AS HUGEINT) * 10000 + buyers) // (2 * buyers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS repeat_rate_pct
FROM counts
