-- Latest non-null order date of every customer.
SELECT c.customer_id, l.last_order_date
FROM shop_customers c
LEFT JOIN (
    SELECT customer_id, max(order_date) AS last_order_date
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
) l ON c.customer_id = l.customer_id
