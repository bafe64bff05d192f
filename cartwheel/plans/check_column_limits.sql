-- Text longer than its declared length and money outside DECIMAL(10,2).
SELECT DISTINCT * FROM (
    SELECT 'customers' AS table_name, customer_id AS key_value, 'customer_name' AS column_name, 'too_long' AS problem, CAST(length(customer_name) AS INTEGER) AS size FROM shop_customers WHERE length(customer_name) > 100
    UNION ALL SELECT 'customers', customer_id, 'email', 'too_long', CAST(length(email) AS INTEGER) FROM shop_customers WHERE length(email) > 100
    UNION ALL SELECT 'customers', customer_id, 'country', 'too_long', CAST(length(country) AS INTEGER) FROM shop_customers WHERE length(country) > 50
    UNION ALL SELECT 'products', product_id, 'product_name', 'too_long', CAST(length(product_name) AS INTEGER) FROM shop_products WHERE length(product_name) > 150
    UNION ALL SELECT 'products', product_id, 'category', 'too_long', CAST(length(category) AS INTEGER) FROM shop_products WHERE length(category) > 100
    UNION ALL SELECT 'products', product_id, 'price', 'out_of_range', CAST(NULL AS INTEGER) FROM shop_products WHERE abs(price) >= 100000000
    UNION ALL SELECT 'orders', order_id, 'total_amount', 'out_of_range', CAST(NULL AS INTEGER) FROM shop_orders WHERE abs(total_amount) >= 100000000
)
