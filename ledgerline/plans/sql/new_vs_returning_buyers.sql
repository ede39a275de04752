-- New against returning buyers per month.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
m AS (SELECT DISTINCT o.customer_id, strftime(o.order_date, '%Y-%m') AS year_month FROM o
      WHERE o.status IN ('Delivered', 'Shipped') AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL),
f AS (SELECT customer_id, min(year_month) AS first_month FROM m GROUP BY 1)
SELECT m.year_month, count(CASE WHEN m.year_month = f.first_month THEN 1 END) AS new_customers,
       count(CASE WHEN m.year_month > f.first_month THEN 1 END) AS returning_customers
FROM m JOIN f ON f.customer_id = m.customer_id GROUP BY 1
