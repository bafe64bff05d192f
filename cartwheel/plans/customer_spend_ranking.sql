-- Dense spending rank over all customers (null spend last) and the rank as a
-- percentage of all customers, rounded once to 2 places.
WITH spend AS (
    SELECT customer_id, sum(total_amount) AS total_spent
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), ranked AS (
    SELECT c.customer_id, s.total_spent,
           dense_rank() OVER (ORDER BY s.total_spent DESC NULLS LAST) AS spending_rank,
           count(*) OVER () AS n_customers
    FROM shop_customers c
    LEFT JOIN spend s ON c.customer_id = s.customer_id
)
SELECT customer_id,
       CAST(total_spent AS DECIMAL(22,2)) AS total_spent,
       CAST(spending_rank AS BIGINT) AS spending_rank,
       CAST(CAST((2 * CAST(spending_rank AS HUGEINT) * 10000 + n_customers) // (2 * n_customers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS percentile
FROM ranked
