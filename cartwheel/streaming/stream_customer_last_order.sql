-- Latest order date and row count of every customer with a dated row.
SELECT customer_id, max(order_date) AS last_order_date, CAST(count(*) AS BIGINT) AS order_rows
FROM shop_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING max(order_date) IS NOT NULL
