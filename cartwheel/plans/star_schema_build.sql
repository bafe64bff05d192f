SELECT
    CAST(date_trunc('month', o.order_date) AS DATE) AS revenue_month,
    c.country,
    p.category,
    COUNT(DISTINCT o.order_id) AS orders,
    CAST(SUM(o.quantity) AS BIGINT) AS units,
    CAST(SUM(o.total_amount) AS DECIMAL(22, 2)) AS revenue
FROM shop_orders o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_products p ON p.product_id = o.product_id
GROUP BY ALL
