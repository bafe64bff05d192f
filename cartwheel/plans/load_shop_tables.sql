-- Rows read, loaded and rejected per table by the validated full refresh.
WITH keyed AS (
    SELECT *, lower(strip_accents(email)) AS k FROM shop_customers
), shared AS (
    SELECT k FROM keyed WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
), customers_ok AS (
    SELECT * FROM keyed
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL AND registration_date IS NOT NULL
      AND length(customer_name) <= 100 AND length(email) <= 100 AND coalesce(length(country), 0) <= 50
      AND k NOT IN (SELECT k FROM shared)
), products_ok AS (
    SELECT * FROM shop_products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
      AND length(product_name) <= 150 AND coalesce(length(category), 0) <= 100 AND abs(price) < 100000000
), current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY created_at DESC NULLS LAST, total_amount DESC NULLS LAST, quantity DESC NULLS LAST,
                     product_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM shop_orders
    ) WHERE rn = 1
), orders_ok AS (
    SELECT * FROM current
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
      AND quantity IS NOT NULL AND total_amount IS NOT NULL AND abs(total_amount) < 100000000
      AND customer_id IN (SELECT customer_id FROM customers_ok)
      AND product_id IN (SELECT product_id FROM products_ok)
), counts AS (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_read, (SELECT count(*) FROM customers_ok) AS rows_loaded
    UNION ALL SELECT 'products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM products_ok)
    UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM orders_ok)
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_loaded AS BIGINT) AS rows_loaded,
       CAST(rows_read - rows_loaded AS BIGINT) AS rows_rejected
FROM counts
