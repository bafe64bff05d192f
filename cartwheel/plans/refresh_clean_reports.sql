-- Orders, spend and churn status of every clean customer that didn't ask for deletion.
WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(email))) AS holders FROM shop_customers
), customers_ok AS (
    SELECT * FROM keyed
    WHERE customer_name IS NOT NULL AND email IS NOT NULL AND registration_date IS NOT NULL AND holders = 1
      AND length(customer_name) <= 100 AND length(email) <= 100 AND coalesce(length(country), 0) <= 50
      AND customer_id NOT IN (SELECT customer_id FROM delete_requests WHERE customer_id IS NOT NULL)
), products_ok AS (
    SELECT * FROM shop_products
    WHERE price IS NOT NULL AND abs(price) < 100000000 AND length(product_name) <= 150 AND coalesce(length(category), 0) <= 100
), current AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY created_at DESC NULLS LAST, total_amount DESC NULLS LAST, quantity DESC NULLS LAST,
                 product_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1
), totals AS (
    SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS total_spent, max(order_date) AS last_order_date
    FROM current
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND abs(total_amount) < 100000000
      AND product_id IN (SELECT product_id FROM products_ok)
    GROUP BY customer_id
)
SELECT c.customer_id, CAST(coalesce(total_orders, 0) AS BIGINT) AS total_orders,
       CAST(total_spent AS DECIMAL(22, 2)) AS total_spent, last_order_date,
       CASE WHEN last_order_date IS NULL OR DATE '2026-07-01' - last_order_date > 90 THEN 'Churned'
            WHEN DATE '2026-07-01' - last_order_date > 30 THEN 'At Risk' ELSE 'Active' END AS churn_status
FROM customers_ok c LEFT JOIN totals t ON t.customer_id = c.customer_id
