-- Distinct orders, units and revenue per catalogue product; zero when unsold.
WITH per_order AS (
    SELECT product_id, order_id, sum(quantity) AS units, sum(total_amount) AS spent
    FROM shop_orders WHERE product_id IS NOT NULL
    GROUP BY product_id, order_id
), per_product AS (
    SELECT product_id, count(order_id) AS orders, sum(units) AS units, sum(spent) AS revenue
    FROM per_order GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category,
       CAST(coalesce(pp.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(pp.units, 0) AS BIGINT) AS units,
       CAST(coalesce(pp.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM shop_products p LEFT JOIN per_product pp ON p.product_id = pp.product_id
