-- Units, orders and revenue per product id and month.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products)
SELECT i.product_id, strftime(o.order_date, '%Y-%m') AS year_month, sum(i.quantity) AS units,
       count(DISTINCT o.order_id) AS orders, CAST(round(sum(i.quantity * i.unit_price * (1 - i.discount)), 2) AS DOUBLE) AS revenue
FROM o JOIN i ON i.order_id = o.order_id
WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date IS NOT NULL AND i.product_id IS NOT NULL
GROUP BY 1, 2
