-- One-row repeat buying summary.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
k AS (SELECT o.customer_id, count(DISTINCT o.order_id) AS order_count FROM o
      WHERE o.status IN ('Delivered', 'Shipped') AND o.customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT count(*) AS total, count(CASE WHEN order_count > 1 THEN 1 END) AS rep, sum(order_count) AS n, max(order_count) AS mx FROM k)
SELECT total AS total_customers_with_orders, CASE WHEN total > 0 THEN rep END AS repeat_customers,
       CASE WHEN (total) IS NULL OR (total) = 0 OR (rep) IS NULL THEN NULL ELSE CAST(sign(CAST((rep) * 1000000 AS HUGEINT)) * sign(CAST((total) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((rep) * 1000000 AS HUGEINT)) + abs(CAST((total) * 1000000 AS HUGEINT))) // (2 * abs(CAST((total) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS repeat_purchase_rate_pct, CASE WHEN (total) IS NULL OR (total) = 0 OR (n) IS NULL THEN NULL ELSE CAST(sign(CAST((n) * 1000000 AS HUGEINT)) * sign(CAST((total) * 1000000 AS HUGEINT)) * ((2 * 100 * abs(CAST((n) * 1000000 AS HUGEINT)) + abs(CAST((total) * 1000000 AS HUGEINT))) // (2 * abs(CAST((total) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_orders_per_customer,
       mx AS max_orders_single_customer
FROM s
