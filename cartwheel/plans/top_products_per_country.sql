-- The five products with most revenue per customer country, ties to the
-- smaller product id.
WITH revenue AS (
    SELECT c.country, o.product_id, sum(o.total_amount) AS revenue
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.product_id IS NOT NULL
    GROUP BY 1, 2
    HAVING sum(o.total_amount) IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product_id) AS rank FROM revenue
)
SELECT country, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM ranked WHERE rank <= 5
