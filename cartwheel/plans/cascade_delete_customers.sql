-- Rows before, removed and after when requested customers and their orders go.
WITH ids AS (
    SELECT DISTINCT customer_id FROM delete_requests WHERE customer_id IS NOT NULL
), counts AS (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM shop_customers) AS b,
           (SELECT count(*) FROM shop_customers WHERE customer_id IN (SELECT customer_id FROM ids)) AS r
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM shop_orders),
           (SELECT count(*) FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM ids))
)
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(r AS BIGINT) AS rows_removed, CAST(b - r AS BIGINT) AS rows_after
FROM counts
