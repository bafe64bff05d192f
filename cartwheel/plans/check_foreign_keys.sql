-- Order rows naming a customer or product that does not exist.
SELECT o.order_id, 'customer_id' AS column_name, o.customer_id AS missing_id
FROM shop_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT o.order_id, 'product_id', o.product_id
FROM shop_orders o
WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id)
