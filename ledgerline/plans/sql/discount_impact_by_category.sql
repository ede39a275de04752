-- List revenue, discount given and net revenue per category.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
g AS (SELECT p.category, sum(i.quantity * i.unit_price) AS list, sum(i.quantity * i.unit_price * i.discount) AS disc,
             sum(i.quantity * i.unit_price * (1 - i.discount)) AS net
      FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
      WHERE o.status IN ('Delivered', 'Shipped') AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND i.discount IS NOT NULL
      GROUP BY p.category)
SELECT category, CAST(round(list, 2) AS DOUBLE) AS list_revenue, CAST(round(disc, 2) AS DOUBLE) AS discount_amount,
       CAST(round(net, 2) AS DOUBLE) AS net_revenue, CASE WHEN (list) IS NULL OR (list) = 0 OR (disc) IS NULL THEN NULL ELSE CAST(sign(CAST((disc) * 1000000 AS HUGEINT)) * sign(CAST((list) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((disc) * 1000000 AS HUGEINT)) + abs(CAST((list) * 1000000 AS HUGEINT))) // (2 * abs(CAST((list) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS discount_pct
FROM g
