-- Rows per first failing validation reason (or ok).
WITH checked AS (
    SELECT CASE WHEN o.customer_id IS NULL OR o.product_id IS NULL OR o.order_date IS NULL
                     OR o.quantity IS NULL OR o.total_amount IS NULL THEN 'null_field'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN o.order_date < c.registration_date THEN 'before_registration'
                WHEN o.quantity <= 0 THEN 'bad_quantity'
                WHEN abs(o.total_amount) >= 100000000 THEN 'amount_out_of_range'
                ELSE 'ok' END AS reason
    FROM shop_orders o
    LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    LEFT JOIN shop_products p ON o.product_id = p.product_id
)
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM checked GROUP BY reason
