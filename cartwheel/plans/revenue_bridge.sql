-- Monthly revenue change by new, returned, lost, grown, shrunk and unchanged customers.
WITH spent AS (
    SELECT date_trunc('month', order_date) AS om, coalesce(CAST(customer_id AS VARCHAR), 'unknown') AS buyer,
           coalesce(sum(total_amount), 0) AS revenue
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT om, lag(om) OVER (ORDER BY om) AS past FROM (SELECT DISTINCT om FROM spent)
), firsts AS (
    SELECT buyer, min(om) AS first_month FROM spent GROUP BY buyer
), moves AS (
    SELECT m.om, CASE WHEN p.buyer IS NULL THEN CASE WHEN f.first_month = m.om THEN 'new' ELSE 'returned' END
                      WHEN s.revenue > p.revenue THEN 'grown' WHEN s.revenue < p.revenue THEN 'shrunk' ELSE 'unchanged' END AS movement,
           s.revenue - coalesce(p.revenue, 0) AS change
    FROM months m JOIN spent s ON s.om = m.om JOIN firsts f ON f.buyer = s.buyer
    LEFT JOIN spent p ON p.om = m.past AND p.buyer = s.buyer
    UNION ALL
    SELECT m.om, 'lost', -p.revenue
    FROM months m JOIN spent p ON p.om = m.past ANTI JOIN spent s ON s.om = m.om AND s.buyer = p.buyer
)
SELECT CAST(om AS DATE) AS revenue_month, movement, count(*) AS customers, CAST(sum(change) AS DECIMAL(22,2)) AS revenue_change
FROM moves GROUP BY om, movement
