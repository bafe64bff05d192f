-- The fifteen seed orders with amounts equal to quantity times price.
WITH prices(product_id, price) AS (
    VALUES (1, 1299.99), (2, 29.99), (3, 12.99), (4, 399.99), (5, 89.99), (6, 59.99), (7, 19.99), (8, 39.99)
), seeded(order_id, customer_id, product_id, order_date, quantity) AS (
    VALUES (1, 1, 1, DATE '2024-01-10', 1), (2, 1, 2, DATE '2024-02-15', 2), (3, 2, 4, DATE '2024-01-20', 1),
           (4, 2, 5, DATE '2024-03-05', 1), (5, 3, 1, DATE '2024-02-01', 1), (6, 3, 6, DATE '2024-04-10', 2),
           (7, 4, 3, DATE '2024-01-15', 5), (8, 4, 5, DATE '2024-02-28', 1), (9, 5, 2, DATE '2024-03-12', 3),
           (10, 5, 7, DATE '2024-04-08', 2), (11, 6, 1, DATE '2024-01-05', 1), (12, 6, 4, DATE '2024-02-10', 1),
           (13, 6, 6, DATE '2024-03-22', 1), (14, 7, 2, DATE '2023-12-20', 1), (15, 8, 5, DATE '2023-10-15', 1)
)
SELECT CAST(s.order_id AS BIGINT) AS order_id, CAST(s.customer_id AS BIGINT) AS customer_id,
       CAST(s.product_id AS BIGINT) AS product_id, s.order_date, CAST(s.quantity AS INTEGER) AS quantity,
       CAST(s.quantity * CAST(p.price AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS total_amount
FROM seeded s JOIN prices p ON s.product_id = p.product_id
