-- Days from signup to first completed order.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products)
SELECT c.customer_id, c.signup_date, min(o.order_date) AS first_order_date,
       CAST(datediff('day', c.signup_date, min(o.order_date)) AS BIGINT) AS days_to_first_order
FROM c JOIN o ON o.customer_id = c.customer_id
WHERE o.status IN ('Delivered', 'Shipped') AND c.signup_date IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
