-- Completed-order revenue per month with previous month and growth.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
m AS (SELECT strftime(o.order_date, '%Y-%m') AS year_month, round(sum(i.quantity * i.unit_price * (1 - i.discount)), 2) AS rev
      FROM o JOIN i ON i.order_id = o.order_id
      WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL GROUP BY 1),
g AS (SELECT year_month, rev, lag(rev) OVER (ORDER BY year_month) AS prev FROM m)
SELECT year_month, CAST(rev AS DOUBLE) AS monthly_revenue, CAST(prev AS DOUBLE) AS prev_month_revenue,
       CASE WHEN (prev) IS NULL OR (prev) = 0 OR (rev - prev) IS NULL THEN NULL ELSE CAST(sign(CAST((rev - prev) * 1000000 AS HUGEINT)) * sign(CAST((prev) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((rev - prev) * 1000000 AS HUGEINT)) + abs(CAST((prev) * 1000000 AS HUGEINT))) // (2 * abs(CAST((prev) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS mom_growth_pct
FROM g
