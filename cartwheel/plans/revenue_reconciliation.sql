-- Order rows and revenue per month and cause, from redelivered copies to valid current orders.
WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, customer_id, product_id, order_date, quantity, total_amount, created_at) AS copy
    FROM shop_orders
), versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, copy
        ORDER BY created_at DESC NULLS LAST, total_amount DESC NULLS LAST, quantity DESC NULLS LAST,
                 product_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS version
    FROM copies
), causes AS (
    SELECT *, CASE
        WHEN copy > 1 THEN 'redelivered'
        WHEN version > 1 THEN 'superseded'
        WHEN customer_id IS NULL OR product_id IS NULL OR order_date IS NULL OR quantity IS NULL OR total_amount IS NULL THEN 'null_field'
        WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer'
        WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
        WHEN abs(total_amount) >= 100000000 THEN 'amount_out_of_range'
        ELSE 'ok' END AS cause
    FROM versions
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, cause, count(*) AS rows,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM causes
GROUP BY 1, 2
