-- Monthly sales, refunds (negative quantities) and their difference.
WITH months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS revenue_month,
           coalesce(sum(total_amount) FILTER (quantity IS NULL OR quantity > 0), 0) AS sales,
           coalesce(sum(abs(total_amount)) FILTER (quantity < 0), 0) AS refunds
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT revenue_month, CAST(sales AS DECIMAL(22, 2)) AS sales_revenue, CAST(refunds AS DECIMAL(22, 2)) AS refund_amount,
       CAST(sales - refunds AS DECIMAL(22, 2)) AS net_revenue
FROM months
