-- Monthly revenue and distinct orders of all known customers.
WITH per_order AS (
    SELECT date_trunc('month', order_date) AS m, order_id, sum(total_amount) AS spent
    FROM shop_orders
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers)
    GROUP BY 1, 2
)
SELECT CAST(m AS DATE) AS revenue_month,
       strftime(m, '%Y-%m') AS month_year,
       CAST(sum(spent) AS DECIMAL(22,2)) AS revenue,
       CAST(count(order_id) AS BIGINT) AS orders
FROM per_order GROUP BY m
