-- Revenue, orders and customers per month and region.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.region, CAST(round(sum(i.quantity * i.unit_price * (1 - i.discount)), 2) AS DOUBLE) AS revenue,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT c.customer_id) AS customers
FROM o JOIN i ON i.order_id = o.order_id JOIN c ON c.customer_id = o.customer_id
WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL
GROUP BY 1, 2
