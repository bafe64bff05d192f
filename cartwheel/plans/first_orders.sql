-- The ten earliest dated order rows of known customers.
SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, o.product_id, o.quantity,
       o.total_amount AS total_order_value
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL
ORDER BY o.order_date, o.order_id NULLS FIRST, o.product_id NULLS FIRST, o.quantity NULLS FIRST,
         o.total_amount NULLS FIRST, o.customer_id NULLS FIRST
LIMIT 10
