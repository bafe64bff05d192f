-- Customer-by-order rows with recency and mart churn status as of 2026-07-01;
-- customers without order rows get one row with null order columns.
WITH per_customer AS (
    SELECT customer_id, max(order_date) AS last_order_date
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.email, c.country, c.registration_date,
       o.order_id, o.order_date, o.product_id, o.quantity, o.total_amount AS order_total_value,
       p.last_order_date,
       CAST(DATE '2026-07-01' - p.last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN p.last_order_date IS NULL THEN 'Churned'
            WHEN DATE '2026-07-01' - p.last_order_date > 90 THEN 'Churned'
            WHEN DATE '2026-07-01' - p.last_order_date > 30 THEN 'At Risk'
            ELSE 'Active' END AS churn_status
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
LEFT JOIN per_customer p ON p.customer_id = c.customer_id
