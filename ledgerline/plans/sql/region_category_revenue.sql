-- Revenue, units, orders and customers per region and category.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products)
SELECT c.region, p.category, count(DISTINCT o.order_id) AS orders, count(DISTINCT c.customer_id) AS customers,
       sum(i.quantity) AS units_sold, CAST(round(sum(i.quantity * i.unit_price * (1 - i.discount)), 2) AS DOUBLE) AS revenue
FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id JOIN c ON c.customer_id = o.customer_id
WHERE o.status IN ('Delivered', 'Shipped')
GROUP BY c.region, p.category
