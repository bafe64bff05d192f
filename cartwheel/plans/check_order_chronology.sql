-- Order rows dated before their customer registered.
SELECT o.order_id, o.customer_id, o.order_date, c.registration_date,
       CAST(c.registration_date - o.order_date AS INTEGER) AS days_early
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date < c.registration_date
