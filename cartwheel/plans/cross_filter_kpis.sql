-- Revenue and distinct orders for every combination of country and mart
-- churn status, with all-country, all-status and grand totals.
WITH per_customer AS (
    SELECT customer_id, max(order_date) AS last_order_date
    FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), dim AS (
    SELECT c.customer_id, c.country,
           CASE WHEN p.last_order_date IS NULL THEN 'Churned'
                WHEN DATE '2026-07-01' - p.last_order_date > 90 THEN 'Churned'
                WHEN DATE '2026-07-01' - p.last_order_date > 30 THEN 'At Risk'
                ELSE 'Active' END AS churn_status
    FROM shop_customers c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
), mart AS (
    SELECT d.country, d.churn_status, o.order_id, o.total_amount
    FROM dim d LEFT JOIN shop_orders o ON o.customer_id = d.customer_id
)
SELECT country, churn_status,
       CAST(grouping(country) + 2 * grouping(churn_status) AS INTEGER) AS grouping_level,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM mart
GROUP BY CUBE (country, churn_status)
