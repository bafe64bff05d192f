-- Mart rows and revenue per order-month partition (null for undated rows).
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY 1
