-- Customers, distinct orders, revenue, order value and revenue share per
-- country as stored (null country is its own group).
WITH headcount AS (
    SELECT country, count(*) AS customers FROM shop_customers GROUP BY country
), per_order AS (
    SELECT c.country, o.order_id, sum(o.total_amount) AS spent
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    GROUP BY c.country, o.order_id
), per_country AS (
    SELECT country, count(order_id) AS orders, sum(spent) AS revenue FROM per_order GROUP BY country
), joined AS (
    SELECT h.country, h.customers, coalesce(p.orders, 0) AS orders, p.revenue
    FROM headcount h LEFT JOIN per_country p ON h.country IS NOT DISTINCT FROM p.country
), scaled AS (
    SELECT *,
           CAST(revenue * 100 AS HUGEINT) AS n,
           CAST(revenue * 100 AS HUGEINT) * 10000 AS n_share,
           CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS d_share
    FROM joined
)
SELECT country,
       CAST(customers AS BIGINT) AS customers,
       CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(sign(n) * ((2 * abs(n) + orders) // (2 * NULLIF(orders, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS avg_order_value,
       CAST(CAST(sign(n_share) * sign(d_share) * ((2 * abs(n_share) + abs(d_share)) // (2 * NULLIF(abs(d_share), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS revenue_share_pct
FROM scaled
