-- The distinct order rows, compared on all seven columns.
SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, total_amount, created_at FROM shop_orders
