-- Order rows whose amount differs from quantity times the current price.
SELECT o.order_id, o.product_id, o.quantity, p.price, o.total_amount,
       CAST(o.quantity * p.price AS DECIMAL(23,2)) AS expected_amount,
       CAST(o.total_amount - o.quantity * p.price AS DECIMAL(24,2)) AS difference
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
WHERE o.quantity IS NOT NULL AND o.total_amount IS NOT NULL AND p.price IS NOT NULL
  AND o.total_amount <> o.quantity * p.price
