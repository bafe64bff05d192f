-- Revenue and distinct orders per customer country and month.
SELECT c.country, CAST(date_trunc('month', o.order_date) AS DATE) AS revenue_month,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
