-- Distinct orders, units and revenue per category and month.
WITH per_order AS (
    SELECT p.category, date_trunc('month', o.order_date) AS m, o.order_id,
           sum(o.quantity) AS units, sum(o.total_amount) AS spent
    FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT category, CAST(m AS DATE) AS revenue_month,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(spent) AS DECIMAL(22,2)) AS revenue
FROM per_order GROUP BY category, m
