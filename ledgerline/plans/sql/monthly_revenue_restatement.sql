-- Revenue known at month close against final revenue.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
l AS (SELECT strftime(o.order_date, '%Y-%m') AS year_month, o.order_id,
             o.recorded_at < timezone('UTC', CAST(date_trunc('month', o.order_date) + INTERVAL 1 MONTH AS TIMESTAMP)) AS on_time,
             i.quantity * i.unit_price * (1 - i.discount) AS rev
      FROM o JOIN i ON i.order_id = o.order_id WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL),
g AS (SELECT year_month, coalesce(sum(CASE WHEN on_time THEN rev END), 0) AS at_close, sum(rev) AS final,
             count(DISTINCT CASE WHEN NOT on_time THEN order_id END) AS late_orders
      FROM l GROUP BY 1)
SELECT year_month, CAST(round(at_close, 2) AS DOUBLE) AS revenue_at_close, CAST(round(final, 2) AS DOUBLE) AS final_revenue,
       late_orders, CASE WHEN (final) IS NULL OR (final) = 0 OR (final - at_close) IS NULL THEN NULL ELSE CAST(sign(CAST((final - at_close) * 1000000 AS HUGEINT)) * sign(CAST((final) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((final - at_close) * 1000000 AS HUGEINT)) + abs(CAST((final) * 1000000 AS HUGEINT))) // (2 * abs(CAST((final) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS restated_pct
FROM g
