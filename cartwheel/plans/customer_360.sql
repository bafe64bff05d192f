-- One profile row per customer as of 2026-07-01.
WITH per_order AS (
    SELECT customer_id, order_id, sum(total_amount) AS spent, min(order_date) AS f, max(order_date) AS l
    FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2
), totals AS (
    SELECT customer_id, count(order_id) AS total_orders, sum(spent) AS total_spent,
           min(f) AS first_order_date, max(l) AS last_order_date
    FROM per_order GROUP BY 1
), by_category AS (
    SELECT o.customer_id, p.category, sum(o.total_amount) AS revenue
    FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL AND p.category IS NOT NULL
    GROUP BY 1, 2
), favourite AS (
    SELECT customer_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC NULLS LAST, category) AS rn
        FROM by_category
    ) WHERE rn = 1
)
SELECT c.customer_id, c.country,
       CAST(coalesce(t.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(t.total_spent AS DECIMAL(22,2)) AS total_spent,
       t.first_order_date, t.last_order_date,
       CASE WHEN t.last_order_date IS NULL THEN 'Churned'
            WHEN DATE '2026-07-01' - t.last_order_date > 90 THEN 'Churned'
            WHEN DATE '2026-07-01' - t.last_order_date > 30 THEN 'At Risk'
            ELSE 'Active' END AS churn_status,
       f.category AS favourite_category
FROM shop_customers c
LEFT JOIN totals t ON c.customer_id = t.customer_id
LEFT JOIN favourite f ON c.customer_id = f.customer_id
