-- Per customer first and last order, orders, revenue and order value.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
ord AS (SELECT o.customer_id, o.order_id, o.order_date, sum(i.quantity * i.unit_price * (1 - i.discount)) AS rev
        FROM o LEFT JOIN i ON i.order_id = o.order_id
        WHERE o.status IN ('Delivered', 'Shipped') AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
             count(*) AS completed_orders, coalesce(sum(rev), 0) AS rev FROM ord GROUP BY 1)
SELECT customer_id, first_order_date, last_order_date, completed_orders, CAST(round(rev, 2) AS DOUBLE) AS revenue,
       CASE WHEN (completed_orders) IS NULL OR (completed_orders) = 0 OR (rev) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 1000000 AS HUGEINT)) * sign(CAST((completed_orders) * 1000000 AS HUGEINT)) * ((2 * 100 * abs(CAST((rev) * 1000000 AS HUGEINT)) + abs(CAST((completed_orders) * 1000000 AS HUGEINT))) // (2 * abs(CAST((completed_orders) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_order_value,
       CAST(datediff('day', first_order_date, last_order_date) AS BIGINT) AS active_days
FROM g
