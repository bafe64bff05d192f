-- Customers whose lower-cased, accent-stripped emails collide.
WITH keyed AS (
    SELECT lower(strip_accents(email)) AS email_key, customer_id, email
    FROM shop_customers WHERE email IS NOT NULL
), sizes AS (
    SELECT email_key, count(*) AS n FROM keyed GROUP BY email_key HAVING count(*) > 1
)
SELECT k.email_key, k.customer_id, k.email, CAST(s.n AS BIGINT) AS group_size
FROM keyed k JOIN sizes s ON k.email_key = s.email_key
