-- Repeat against one-time buyers.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
k AS (SELECT o.customer_id, count(DISTINCT o.order_id) AS order_count FROM o
      WHERE o.status IN ('Delivered', 'Shipped') AND o.customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT count(*) AS total, count(CASE WHEN order_count > 1 THEN 1 END) AS rep FROM k),
b AS (SELECT 'Repeat Buyers' AS buyer_type, rep AS customers, total FROM s
      UNION ALL SELECT 'One-Time', total - rep, total FROM s)
SELECT buyer_type, CAST(customers AS BIGINT) AS customers, CASE WHEN (total) IS NULL OR (total) = 0 OR (customers) IS NULL THEN NULL ELSE CAST(sign(CAST((customers) * 1000000 AS HUGEINT)) * sign(CAST((total) * 1000000 AS HUGEINT)) * ((2 * 1000 * abs(CAST((customers) * 1000000 AS HUGEINT)) + abs(CAST((total) * 1000000 AS HUGEINT))) // (2 * abs(CAST((total) * 1000000 AS HUGEINT)))) AS DOUBLE) / 10.0 END AS share_pct FROM b
