-- Retention per cohort for periods 0 to 11.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
a AS (SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month, strftime(o.order_date, '%Y-%m') AS order_month,
             12 * (year(o.order_date) - year(c.signup_date)) + (month(o.order_date) - month(c.signup_date)) AS period_number,
             count(DISTINCT c.customer_id) AS active_customers
      FROM c JOIN o ON o.customer_id = c.customer_id
      WHERE o.status IN ('Delivered', 'Shipped') AND c.signup_date IS NOT NULL AND o.order_date IS NOT NULL
      GROUP BY 1, 2, 3),
z AS (SELECT cohort_month, active_customers AS cohort_size FROM a WHERE period_number = 0),
r AS (SELECT a.cohort_month, z.cohort_size, CAST(a.period_number AS BIGINT) AS period_number, a.active_customers,
             CASE WHEN (z.cohort_size) IS NULL OR (z.cohort_size) = 0 OR (a.active_customers) IS NULL THEN NULL ELSE CAST(sign(CAST((a.active_customers) * 1000000 AS HUGEINT)) * sign(CAST((z.cohort_size) * 1000000 AS HUGEINT)) * ((2 * 1000 * abs(CAST((a.active_customers) * 1000000 AS HUGEINT)) + abs(CAST((z.cohort_size) * 1000000 AS HUGEINT))) // (2 * abs(CAST((z.cohort_size) * 1000000 AS HUGEINT)))) AS DOUBLE) / 10.0 END AS retention_pct
      FROM a JOIN z ON z.cohort_month = a.cohort_month WHERE a.period_number BETWEEN 0 AND 11)
SELECT * FROM r
