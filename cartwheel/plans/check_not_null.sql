-- Null count of every declared NOT NULL column.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM shop_customers
UNION ALL SELECT 'customers', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM shop_customers
UNION ALL SELECT 'customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM shop_customers
UNION ALL SELECT 'customers', 'registration_date', count(*) FILTER (WHERE registration_date IS NULL) FROM shop_customers
UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM shop_products
UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM shop_products
UNION ALL SELECT 'products', 'price', count(*) FILTER (WHERE price IS NULL) FROM shop_products
UNION ALL SELECT 'orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM shop_orders
