-- Orders dated before their customer's signup.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT DISTINCT * FROM customers)
SELECT DISTINCT o.order_id, o.customer_id, o.order_date, c.signup_date,
       CAST(datediff('day', o.order_date, c.signup_date) AS BIGINT) AS days_early
FROM o JOIN c ON c.customer_id = o.customer_id
WHERE o.order_date IS NOT NULL AND c.signup_date IS NOT NULL AND o.order_date < c.signup_date
