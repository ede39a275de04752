-- Orders with lines, revenue and average order value per month.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
g AS (SELECT strftime(o.order_date, '%Y-%m') AS year_month, count(DISTINCT o.order_id) AS orders, sum(i.quantity * i.unit_price * (1 - i.discount)) AS rev
      FROM o JOIN i ON i.order_id = o.order_id
      WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL GROUP BY 1)
SELECT year_month, orders, CAST(round(rev, 2) AS DOUBLE) AS revenue, CASE WHEN (orders) IS NULL OR (orders) = 0 OR (rev) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 1000000 AS HUGEINT)) * sign(CAST((orders) * 1000000 AS HUGEINT)) * ((2 * 100 * abs(CAST((rev) * 1000000 AS HUGEINT)) + abs(CAST((orders) * 1000000 AS HUGEINT))) // (2 * abs(CAST((orders) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_order_value
FROM g
