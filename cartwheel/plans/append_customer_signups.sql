-- Status of each signup line and the consecutive ids of added lines.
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
), decided AS (
    SELECT batch_id, line_no, submitted_at, CASE WHEN rn = 1 THEN 'added' ELSE 'repeated_email' END AS status FROM ranked
    UNION ALL
    SELECT batch_id, line_no, submitted_at, early FROM checked WHERE early IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY submitted_at, batch_id, line_no) AS pos FROM decided WHERE status = 'added'
)
SELECT d.batch_id, d.line_no, d.status,
       CAST(CASE WHEN d.status = 'added' THEN (SELECT max(customer_id) FROM shop_customers) + n.pos END AS BIGINT) AS customer_id
FROM decided d LEFT JOIN numbered n ON d.batch_id = n.batch_id AND d.line_no = n.line_no
