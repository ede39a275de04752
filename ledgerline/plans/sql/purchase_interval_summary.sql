-- Pooled mean days between distinct completed order dates per segment.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT DISTINCT * FROM customers),
d AS (SELECT DISTINCT customer_id, order_date FROM o
      WHERE status IN ('Delivered', 'Shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL),
p AS (SELECT customer_id, count(*) - 1 AS gaps, datediff('day', min(order_date), max(order_date)) AS days
      FROM d GROUP BY 1 HAVING count(*) >= 2),
g AS (SELECT c.segment, count(*) AS repeat_customers, sum(p.gaps) AS purchase_gaps, sum(p.days) AS days
      FROM p JOIN c ON c.customer_id = p.customer_id GROUP BY 1)
SELECT segment, repeat_customers, CAST(purchase_gaps AS BIGINT) AS purchase_gaps,
       CASE WHEN (purchase_gaps) IS NULL OR (purchase_gaps) = 0 OR (days) IS NULL THEN NULL ELSE CAST(sign(CAST((days) * 1000000 AS HUGEINT)) * sign(CAST((purchase_gaps) * 1000000 AS HUGEINT)) * ((2 * 10 * abs(CAST((days) * 1000000 AS HUGEINT)) + abs(CAST((purchase_gaps) * 1000000 AS HUGEINT))) // (2 * abs(CAST((purchase_gaps) * 1000000 AS HUGEINT)))) AS DOUBLE) / 10.0 END AS avg_days_between_orders
FROM g
