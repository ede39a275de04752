-- Orders per month and status with shares.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
g AS (SELECT strftime(o.order_date, '%Y-%m') AS year_month, o.status, count(DISTINCT o.order_id) AS orders
      FROM o WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(orders) OVER (PARTITION BY year_month) AS total FROM g)
SELECT year_month, status, orders, CASE WHEN (total) IS NULL OR (total) = 0 OR (orders) IS NULL THEN NULL ELSE CAST(sign(CAST((orders) * 1000000 AS HUGEINT)) * sign(CAST((total) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((orders) * 1000000 AS HUGEINT)) + abs(CAST((total) * 1000000 AS HUGEINT))) // (2 * abs(CAST((total) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS share_pct FROM t
