-- Buying customers, orders, revenue and mean line revenue per region.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
l AS (SELECT c.region, c.customer_id, o.order_id, i.quantity * i.unit_price * (1 - i.discount) AS rev
      FROM c JOIN o ON o.customer_id = c.customer_id JOIN i ON i.order_id = o.order_id
      WHERE o.status IN ('Delivered', 'Shipped')),
g AS (SELECT region, count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
             sum(rev) AS rev, count(rev) AS n FROM l GROUP BY region)
SELECT region, total_customers, total_orders, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       CASE WHEN (n) IS NULL OR (n) = 0 OR (rev) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 1000000 AS HUGEINT)) * sign(CAST((n) * 1000000 AS HUGEINT)) * ((2 * 100 * abs(CAST((rev) * 1000000 AS HUGEINT)) + abs(CAST((n) * 1000000 AS HUGEINT))) // (2 * abs(CAST((n) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_item_revenue
FROM g
