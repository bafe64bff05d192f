-- Recency and churn status of every customer as of 2026-07-01; a customer
-- without a dated order stays Active.
WITH last AS (
    SELECT customer_id, max(order_date) AS last_order_date
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.email, l.last_order_date,
       CAST(DATE '2026-07-01' - l.last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN DATE '2026-07-01' - l.last_order_date > 90 THEN 'Churned'
            WHEN DATE '2026-07-01' - l.last_order_date > 30 THEN 'At Risk'
            ELSE 'Active' END AS customer_status
FROM shop_customers c
LEFT JOIN last l ON c.customer_id = l.customer_id
