-- Recency, frequency and monetary quintile scores of every buyer as of
-- 2026-07-01; ties take their lowest rank.
WITH per_order AS (
    SELECT customer_id, order_id, sum(total_amount) AS spent, max(order_date) AS l,
           count(*) FILTER (WHERE order_date IS NOT NULL AND total_amount IS NOT NULL) AS q
    FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2
), per_customer AS (
    SELECT customer_id, count(order_id) AS frequency, sum(spent) AS monetary, max(l) AS last_order, sum(q) AS q
    FROM per_order GROUP BY 1 HAVING sum(q) > 0
), buyers AS (
    SELECT customer_id, CAST(DATE '2026-07-01' - last_order AS INTEGER) AS recency_days, frequency, monetary,
           count(*) OVER () AS nb
    FROM per_customer WHERE customer_id IN (SELECT customer_id FROM shop_customers)
), ranked AS (
    SELECT *,
           rank() OVER (ORDER BY recency_days DESC) AS rr,
           rank() OVER (ORDER BY frequency) AS fr,
           rank() OVER (ORDER BY monetary) AS mr
    FROM buyers
)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary AS DECIMAL(22,2)) AS monetary,
       CAST(5 * (rr - 1) // nb + 1 AS INTEGER) AS r_score,
       CAST(5 * (fr - 1) // nb + 1 AS INTEGER) AS f_score,
       CAST(5 * (mr - 1) // nb + 1 AS INTEGER) AS m_score,
       CAST(5 * (rr - 1) // nb + 1 AS VARCHAR) || CAST(5 * (fr - 1) // nb + 1 AS VARCHAR) || CAST(5 * (mr - 1) // nb + 1 AS VARCHAR) AS rfm_code
FROM ranked
