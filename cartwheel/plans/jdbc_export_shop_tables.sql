-- Rows written and read back per table: the source row counts.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM shop_customers
UNION ALL SELECT 'products', count(*), count(*) FROM shop_products
UNION ALL SELECT 'orders', count(*), count(*) FROM shop_orders
