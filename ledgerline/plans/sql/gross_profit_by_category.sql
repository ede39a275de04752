-- Revenue, gross profit and margin per category.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
l AS (SELECT p.category, i.quantity * i.unit_price * (1 - i.discount) AS rev, i.quantity * (i.unit_price - p.cost) * (1 - i.discount) AS profit
      FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id WHERE o.status IN ('Delivered', 'Shipped')),
g AS (SELECT category, sum(rev) AS rev, sum(profit) AS profit,
             sum(CASE WHEN rev IS NOT NULL AND profit IS NOT NULL THEN rev END) AS rev_both,
             sum(CASE WHEN rev IS NOT NULL AND profit IS NOT NULL THEN profit END) AS profit_both
      FROM l GROUP BY category)
SELECT category, CAST(round(rev, 2) AS DOUBLE) AS revenue, CAST(round(profit, 2) AS DOUBLE) AS gross_profit,
       CASE WHEN (rev_both) IS NULL OR (rev_both) = 0 OR (profit_both) IS NULL THEN NULL ELSE CAST(sign(CAST((profit_both) * 1000000 AS HUGEINT)) * sign(CAST((rev_both) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((profit_both) * 1000000 AS HUGEINT)) + abs(CAST((rev_both) * 1000000 AS HUGEINT))) // (2 * abs(CAST((rev_both) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS margin_pct
FROM g
