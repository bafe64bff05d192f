-- Month-over-month growth against the previous month with orders, rounded
-- once in hundredths of a percent; the trend tests the unrounded change.
WITH monthly AS (
    SELECT date_trunc('month', order_date) AS revenue_month, sum(total_amount) AS revenue
    FROM shop_orders
    WHERE order_date IS NOT NULL
    GROUP BY 1
), lagged AS (
    SELECT revenue_month, revenue, lag(revenue) OVER (ORDER BY revenue_month) AS previous
    FROM monthly
), scaled AS (
    SELECT *,
           CAST((revenue - previous) * 100 AS HUGEINT) * 10000 AS n,
           CAST(previous * 100 AS HUGEINT) AS d
    FROM lagged
)
SELECT strftime(revenue_month, '%Y-%m') AS month_year,
       CAST(revenue AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(previous AS DECIMAL(22,2)) AS previous_month_revenue,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * NULLIF(abs(d), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS mom_growth_percentage,
       CASE WHEN previous IS NULL THEN 'First Month'
            WHEN sign(revenue - previous) * sign(previous) > 0 THEN 'Growth'
            ELSE 'Decline' END AS trend
FROM scaled
