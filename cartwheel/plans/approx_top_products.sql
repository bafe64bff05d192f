-- Products holding at least 1% of the order rows with a product, with their row counts.
WITH counts AS (
    SELECT product_id, count(*) AS n FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, CAST(n AS BIGINT) AS approx_rows
FROM counts WHERE n >= 0.01 * (SELECT sum(n) FROM counts)
