-- Arrival delay in whole UTC days per order month; late means over 7 days.
WITH rows AS (
    SELECT date_trunc('month', order_date) AS m,
           CAST(timezone('UTC', created_at) AS DATE) - order_date AS delay,
           total_amount
    FROM shop_orders WHERE order_date IS NOT NULL AND created_at IS NOT NULL
)
SELECT CAST(m AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 7) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(total_amount) FILTER (WHERE delay > 7), 0) AS DECIMAL(22,2)) AS late_revenue,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM rows GROUP BY m
