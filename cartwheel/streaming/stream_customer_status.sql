-- Churn status of every buyer as of 2026-07-01.
SELECT customer_id, max(order_date) AS last_order_date,
       CAST(DATE '2026-07-01' - max(order_date) AS INTEGER) AS days_since_last_order,
       CASE WHEN DATE '2026-07-01' - max(order_date) > 90 THEN 'Churned'
            WHEN DATE '2026-07-01' - max(order_date) > 30 THEN 'At Risk'
            ELSE 'Active' END AS customer_status
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
