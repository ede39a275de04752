-- Shipping charged per month and customer region.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.region, count(DISTINCT o.order_id) AS orders,
             sum(o.shipping_cost) AS shipping, count(o.shipping_cost) AS charged,
             count(CASE WHEN o.shipping_cost = 0 THEN 1 END) AS free
      FROM o JOIN c ON c.customer_id = o.customer_id
      WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL
      GROUP BY 1, 2)
SELECT year_month, region, orders, coalesce(CAST(round(shipping, 2) AS DOUBLE), 0.0) AS shipping_revenue,
       free AS free_shipping_orders, CASE WHEN (charged) IS NULL OR (charged) = 0 OR (shipping) IS NULL THEN NULL ELSE CAST(sign(CAST((shipping) * 1000000 AS HUGEINT)) * sign(CAST((charged) * 1000000 AS HUGEINT)) * ((2 * 100 * abs(CAST((shipping) * 1000000 AS HUGEINT)) + abs(CAST((charged) * 1000000 AS HUGEINT))) // (2 * abs(CAST((charged) * 1000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_shipping_cost
FROM g
