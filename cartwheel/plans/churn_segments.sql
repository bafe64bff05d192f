-- Distinct customers and revenue per mart churn status as of 2026-07-01.
WITH per_customer AS (
    SELECT customer_id, max(order_date) AS last_order_date, sum(total_amount) AS spent
    FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), status AS (
    SELECT c.customer_id, p.spent,
           CASE WHEN p.last_order_date IS NULL THEN 'Churned'
                WHEN DATE '2026-07-01' - p.last_order_date > 90 THEN 'Churned'
                WHEN DATE '2026-07-01' - p.last_order_date > 30 THEN 'At Risk'
                ELSE 'Active' END AS churn_status
    FROM shop_customers c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
)
SELECT churn_status,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(spent) AS DECIMAL(22,2)) AS revenue
FROM status GROUP BY churn_status
