-- Customers by status at the end of each month and of the month before it.
WITH months AS (
    SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS month_end, CAST(m AS DATE) - 1 AS month_before
    FROM generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS series(m)
), latest AS (
    SELECT month, month_end, month_before, c.customer_id, c.registration_date,
           max(order_date) FILTER (order_date <= month_end) AS last_now,
           max(order_date) FILTER (order_date <= month_before) AS last_before
    FROM shop_customers c JOIN months ON c.registration_date <= month_end
    LEFT JOIN (SELECT DISTINCT customer_id, order_date FROM shop_orders) o ON o.customer_id = c.customer_id
    GROUP BY ALL
), statuses AS (
    SELECT month,
           CASE WHEN registration_date > month_before THEN NULL
                WHEN last_before IS NULL OR month_before - last_before > 90 THEN 'Churned'
                WHEN month_before - last_before > 30 THEN 'At Risk' ELSE 'Active' END AS previous_status,
           CASE WHEN last_now IS NULL OR month_end - last_now > 90 THEN 'Churned'
                WHEN month_end - last_now > 30 THEN 'At Risk' ELSE 'Active' END AS status
    FROM latest
)
SELECT month, previous_status, status, count(*) AS customers FROM statuses GROUP BY ALL
