-- Headline figures over all arrived rows.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
b AS (SELECT o.order_id, o.customer_id, round(i.quantity * i.unit_price * (1 - i.discount), 2) AS line_revenue
      FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id JOIN c ON c.customer_id = o.customer_id
      WHERE o.status IN ('Delivered', 'Shipped')),
k AS (SELECT sum(line_revenue) AS rev, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers FROM b)
SELECT coalesce(CAST(round(rev, 2) AS DOUBLE), 0.0) AS total_revenue, orders AS total_orders,
       coalesce(CASE WHEN (orders) IS NULL OR (orders) = 0 OR (rev) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 1000000 AS HUGEINT)) * sign(CAST((orders) * 1000000 AS HUGEINT)) * ((2 * 100 * abs(CAST((rev) * 1000000 AS HUGEINT)) + abs(CAST((orders) * 1000000 AS HUGEINT))) // (2 * abs(CAST((orders) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END, 0.0) AS avg_order_value, customers AS active_customers
FROM k
