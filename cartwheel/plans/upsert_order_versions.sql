-- The current version of each order id: latest created_at (null oldest),
-- then larger amount, quantity, product, customer and date, nulls smallest.
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, created_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY created_at DESC NULLS LAST, total_amount DESC NULLS LAST, quantity DESC NULLS LAST,
                 product_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM shop_orders
) WHERE rn = 1
