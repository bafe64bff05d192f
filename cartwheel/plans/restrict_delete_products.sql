-- Outcome of each requested product delete: blocked while ordered.
WITH ids AS (
    SELECT DISTINCT product_id FROM delete_requests WHERE product_id IS NOT NULL
), refs AS (
    SELECT product_id, count(*) AS n FROM shop_orders WHERE product_id IN (SELECT product_id FROM ids) GROUP BY product_id
)
SELECT i.product_id, CAST(coalesce(r.n, 0) AS BIGINT) AS order_rows,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'blocked'
            WHEN i.product_id IN (SELECT product_id FROM shop_products) THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM ids i LEFT JOIN refs r ON i.product_id = r.product_id
