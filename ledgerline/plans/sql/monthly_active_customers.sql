-- Distinct buyers and orders per month.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, count(DISTINCT o.customer_id) AS active_customers,
       count(DISTINCT o.order_id) AS orders
FROM o WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL GROUP BY 1
