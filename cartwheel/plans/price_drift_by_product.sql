-- Order rows charged another amount than quantity times list price, per product.
WITH rows AS (
    SELECT o.product_id, o.total_amount - o.quantity * p.price AS drift
    FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
    WHERE o.quantity IS NOT NULL AND o.total_amount IS NOT NULL AND p.price IS NOT NULL
)
SELECT product_id,
       CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE drift <> 0) AS BIGINT) AS drifting_rows,
       CAST(sum(drift) FILTER (WHERE drift <> 0) AS DECIMAL(38,2)) AS drift_amount
FROM rows GROUP BY product_id
HAVING count(*) FILTER (WHERE drift <> 0) > 0
