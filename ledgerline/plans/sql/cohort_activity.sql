-- Distinct buyers per signup cohort and order month.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
a AS (SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month, strftime(o.order_date, '%Y-%m') AS order_month,
             12 * (year(o.order_date) - year(c.signup_date)) + (month(o.order_date) - month(c.signup_date)) AS period_number,
             count(DISTINCT c.customer_id) AS active_customers
      FROM c JOIN o ON o.customer_id = c.customer_id
      WHERE o.status IN ('Delivered', 'Shipped') AND c.signup_date IS NOT NULL AND o.order_date IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT cohort_month, order_month, CAST(period_number AS BIGINT) AS period_number, active_customers FROM a
