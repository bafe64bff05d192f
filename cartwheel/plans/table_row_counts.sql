-- Row count of each shop table.
SELECT 'Customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_customers
UNION ALL
SELECT 'Products', CAST(count(*) AS BIGINT) FROM shop_products
UNION ALL
SELECT 'Orders', CAST(count(*) AS BIGINT) FROM shop_orders
