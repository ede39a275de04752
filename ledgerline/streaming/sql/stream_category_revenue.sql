-- Orders, units and revenue per category over all arrived rows.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products)
SELECT p.category, count(DISTINCT o.order_id) AS total_orders, sum(i.quantity) AS units_sold,
       CAST(round(sum(i.quantity * i.unit_price * (1 - i.discount)), 2) AS DOUBLE) AS total_revenue
FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
WHERE o.status IN ('Delivered', 'Shipped')
GROUP BY 1
