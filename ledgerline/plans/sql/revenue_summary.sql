-- Months covered and the sum of rounded monthly revenue.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
m AS (SELECT strftime(o.order_date, '%Y-%m') AS year_month, round(sum(i.quantity * i.unit_price * (1 - i.discount)), 2) AS rev
      FROM o JOIN i ON i.order_id = o.order_id
      WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL GROUP BY 1)
SELECT count(*) AS months_covered, CAST(sum(rev) AS DOUBLE) AS total_revenue FROM m
