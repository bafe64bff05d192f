-- The most frequent spelling of every country and category, ignoring letter case and outer spaces.
WITH stored AS (
    SELECT 'country' AS column_name, country AS stored_value, count(*) AS n FROM shop_customers WHERE country IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'category', category, count(*) FROM shop_products WHERE category IS NOT NULL GROUP BY ALL
), spellings AS (
    SELECT column_name, trim(stored_value, ' ') AS spelling, sum(n) AS n FROM stored GROUP BY ALL
), standards AS (
    SELECT column_name, lower(spelling) AS label, spelling,
           row_number() OVER (PARTITION BY column_name, lower(spelling) ORDER BY n DESC, spelling) AS place
    FROM spellings
)
SELECT s.column_name, s.stored_value, t.spelling AS standard_value, CAST(s.n AS BIGINT) AS rows
FROM stored s JOIN standards t ON t.column_name = s.column_name AND t.label = lower(trim(s.stored_value, ' ')) AND t.place = 1
