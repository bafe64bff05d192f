-- Monthly revenue and dated row count over all order rows.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS revenue_month,
       strftime(date_trunc('month', order_date), '%Y-%m') AS month_year,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(count(*) AS BIGINT) AS rows
FROM shop_orders WHERE order_date IS NOT NULL
GROUP BY 1, 2
