-- Distinct completed orders per customer id.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
k AS (SELECT o.customer_id, count(DISTINCT o.order_id) AS order_count FROM o
      WHERE o.status IN ('Delivered', 'Shipped') AND o.customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, order_count FROM k
