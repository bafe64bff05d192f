-- Accounts merged into the oldest one with the same email, ignoring case and accents, and their order rows.
WITH accounts AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(strip_accents(email))) AS surviving_customer_id
    FROM shop_customers WHERE email IS NOT NULL
), order_rows AS (
    SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY customer_id
)
SELECT a.customer_id, surviving_customer_id, CAST(coalesce(n, 0) AS BIGINT) AS order_rows
FROM accounts a LEFT JOIN order_rows o ON o.customer_id = a.customer_id
WHERE a.customer_id <> surviving_customer_id
