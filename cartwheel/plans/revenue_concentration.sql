-- Revenue share of the largest customer, the top 1% and the top 10% of
-- customers with positive spend.
WITH spend AS (
    SELECT customer_id, sum(total_amount) AS spend
    FROM shop_orders WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING sum(total_amount) > 0
), ranked AS (
    SELECT spend, row_number() OVER (ORDER BY spend DESC) AS pos FROM spend
), stats AS (
    SELECT count(*) AS c, sum(spend) AS total FROM spend
), tiers AS (
    SELECT 'top_1' AS tier, CAST(1 AS BIGINT) AS m, total FROM stats WHERE c > 0
    UNION ALL SELECT 'top_1pct', CAST((c + 99) // 100 AS BIGINT), total FROM stats WHERE c > 0
    UNION ALL SELECT 'top_10pct', CAST((c + 9) // 10 AS BIGINT), total FROM stats WHERE c > 0
), sums AS (
    SELECT t.tier, t.m, t.total, sum(r.spend) AS revenue
    FROM tiers t JOIN ranked r ON r.pos <= t.m
    GROUP BY t.tier, t.m, t.total
), scaled AS (
    SELECT *, CAST(revenue * 100 AS HUGEINT) * 10000 AS n, CAST(total * 100 AS HUGEINT) AS d FROM sums
)
SELECT tier, m AS customers, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share_pct
FROM scaled
