-- Orders, units, revenue and revenue share per category.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
g AS (SELECT p.category, count(DISTINCT o.order_id) AS total_orders, sum(i.quantity) AS units_sold, sum(i.quantity * i.unit_price * (1 - i.discount)) AS rev
      FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
      WHERE o.status IN ('Delivered', 'Shipped') GROUP BY p.category),
t AS (SELECT *, sum(rev) OVER () AS total FROM g)
SELECT category, total_orders, units_sold, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       CASE WHEN (total) IS NULL OR (total) = 0 OR (rev) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 1000000 AS HUGEINT)) * sign(CAST((total) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((rev) * 1000000 AS HUGEINT)) + abs(CAST((total) * 1000000 AS HUGEINT))) // (2 * abs(CAST((total) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS revenue_share_pct
FROM t
