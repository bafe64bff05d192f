-- Null or repeated primary keys with their row and distinct-version counts.
WITH c AS (
    SELECT customer_id AS k, count(*) AS copies FROM shop_customers
    GROUP BY customer_id, customer_name, email, country, registration_date, created_at
), p AS (
    SELECT product_id AS k, count(*) AS copies FROM shop_products
    GROUP BY product_id, product_name, category, price, stock_quantity, created_at
), o AS (
    SELECT order_id AS k, count(*) AS copies FROM shop_orders
    GROUP BY order_id, customer_id, product_id, order_date, quantity, total_amount, created_at
), keys AS (
    SELECT 'customers' AS table_name, k, sum(copies) AS row_count, count(*) AS versions FROM c GROUP BY k
    UNION ALL SELECT 'products', k, sum(copies), count(*) FROM p GROUP BY k
    UNION ALL SELECT 'orders', k, sum(copies), count(*) FROM o GROUP BY k
)
SELECT table_name, k AS key_value, CAST(row_count AS BIGINT) AS row_count, CAST(versions AS BIGINT) AS versions
FROM keys WHERE k IS NULL OR row_count > 1
