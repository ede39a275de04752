-- Top ten sold products by catalogue margin percentage.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
s AS (SELECT i.product_id, sum(i.quantity * (i.unit_price - p.cost) * (1 - i.discount)) AS profit
      FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
      WHERE o.status IN ('Delivered', 'Shipped') GROUP BY i.product_id),
m AS (SELECT s.product_id, p.name AS product_name, p.category, p.price, p.cost,
             CASE WHEN (p.price) IS NULL OR (p.price) = 0 OR (p.price - p.cost) IS NULL THEN NULL ELSE CAST(sign(CAST((p.price - p.cost) * 1000000 AS HUGEINT)) * sign(CAST((p.price) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((p.price - p.cost) * 1000000 AS HUGEINT)) + abs(CAST((p.price) * 1000000 AS HUGEINT))) // (2 * abs(CAST((p.price) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS margin_pct, profit
      FROM s JOIN p ON p.product_id = s.product_id)
SELECT product_id, product_name, category, CAST(price AS DOUBLE) AS price, CAST(cost AS DOUBLE) AS cost,
       CAST(price - cost AS DOUBLE) AS gross_margin_per_unit, margin_pct,
       CAST(round(profit, 2) AS DOUBLE) AS total_gross_profit
FROM m
ORDER BY margin_pct DESC NULLS LAST, product_id
LIMIT 10
