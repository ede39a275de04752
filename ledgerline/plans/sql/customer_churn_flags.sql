-- Buying customers with days since their last completed order and a churn flag.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers),
ord AS (SELECT o.customer_id, o.order_id, max(o.order_date) AS order_date,
               sum(i.quantity * i.unit_price * (1 - i.discount)) AS rev
        FROM o LEFT JOIN i ON i.order_id = o.order_id
        WHERE o.status IN ('Delivered', 'Shipped') AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
        GROUP BY 1, 2),
g AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS completed_orders,
             coalesce(sum(rev), 0) AS rev FROM ord GROUP BY 1)
SELECT g.customer_id, c.region, c.segment, g.last_order_date,
       CAST(datediff('day', g.last_order_date, DATE '2026-01-01') AS BIGINT) AS days_since_last_order,
       g.completed_orders, CAST(round(g.rev, 2) AS DOUBLE) AS revenue,
       datediff('day', g.last_order_date, DATE '2026-01-01') > 180 AS churned
FROM g JOIN c ON c.customer_id = g.customer_id
