-- Signup lines per status: missing fields, too long, an email already known
-- (a customer or an earlier added line, ignoring case and accents), or added.
WITH lines AS (
    SELECT *, lower(strip_accents(email)) AS k FROM customer_signups
), existing AS (
    SELECT DISTINCT lower(strip_accents(email)) AS k FROM shop_customers WHERE email IS NOT NULL
), checked AS (
    SELECT *,
           CASE WHEN customer_name IS NULL OR email IS NULL OR registration_date IS NULL THEN 'missing_field'
                WHEN length(customer_name) > 100 OR length(email) > 100 OR coalesce(length(country), 0) > 50 THEN 'too_long'
                WHEN k IN (SELECT k FROM existing) THEN 'existing_email'
           END AS early
    FROM lines
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY submitted_at, batch_id, line_no) AS rn
    FROM checked WHERE early IS NULL
), statuses AS (
    SELECT CASE WHEN rn = 1 THEN 'added' ELSE 'existing_email' END AS status FROM ranked
    UNION ALL SELECT early FROM checked WHERE early IS NOT NULL
)
SELECT status, CAST(count(*) AS BIGINT) AS lines FROM statuses GROUP BY status
