-- Orders per month and arrival-delay bucket.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT order_id, order_date, recorded_at FROM shop_orders WHERE order_date IS NOT NULL),
d AS (SELECT strftime(order_date, '%Y-%m') AS year_month,
             datediff('day', order_date, CAST(timezone('UTC', recorded_at) AS DATE)) AS delay FROM o),
b AS (SELECT year_month, delay,
             CASE WHEN delay BETWEEN 0 AND 1 THEN '0-1' WHEN delay BETWEEN 2 AND 7 THEN '2-7'
                  WHEN delay BETWEEN 8 AND 30 THEN '8-30' WHEN delay BETWEEN 31 AND 90 THEN '31-90'
                  WHEN delay >= 91 THEN '91+' ELSE 'early' END AS delay_bucket FROM d),
g AS (SELECT year_month, delay_bucket, count(*) AS orders, max(delay) AS max_delay_days FROM b GROUP BY 1, 2),
t AS (SELECT *, sum(orders) OVER (PARTITION BY year_month) AS total FROM g)
SELECT year_month, delay_bucket, orders, CASE WHEN (total) IS NULL OR (total) = 0 OR (orders) IS NULL THEN NULL ELSE CAST(sign(CAST((orders) * 1000000 AS HUGEINT)) * sign(CAST((total) * 1000000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((orders) * 1000000 AS HUGEINT)) + abs(CAST((total) * 1000000 AS HUGEINT))) // (2 * abs(CAST((total) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS share_pct,
       CAST(max_delay_days AS BIGINT) AS max_delay_days
FROM t
