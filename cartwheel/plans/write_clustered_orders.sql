-- Every order row, unchanged.
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, created_at FROM shop_orders
