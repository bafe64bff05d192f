-- Customers of each registration-month cohort ordering in each later month.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', registration_date) AS cm
    FROM shop_customers WHERE registration_date IS NOT NULL
), sizes AS (
    SELECT cm, count(*) AS n FROM cohorts GROUP BY cm
), active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS om
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), offsets AS (
    SELECT co.cm, (year(a.om) - year(co.cm)) * 12 + month(a.om) - month(co.cm) AS off
    FROM active a JOIN cohorts co ON a.customer_id = co.customer_id
    WHERE a.om >= co.cm
)
SELECT CAST(o.cm AS DATE) AS cohort_month, CAST(o.off AS INTEGER) AS month_offset,
       CAST(s.n AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(CAST((2 * CAST(count(*) AS HUGEINT) * 10000 + s.n) // (2 * s.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS retention_pct
FROM offsets o JOIN sizes s ON o.cm = s.cm
GROUP BY o.cm, o.off, s.n
