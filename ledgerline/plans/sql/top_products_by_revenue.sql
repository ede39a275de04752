-- Top ten products by completed-order revenue.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
s AS (SELECT i.product_id, count(DISTINCT o.order_id) AS total_orders, sum(i.quantity) AS total_units_sold,
             round(sum(i.quantity * i.unit_price * (1 - i.discount)), 2) AS rev
      FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
      WHERE o.status IN ('Delivered', 'Shipped') GROUP BY i.product_id)
SELECT s.product_id, p.name AS product_name, p.category, p.sub_category, total_orders, total_units_sold,
       CAST(rev AS DOUBLE) AS total_revenue
FROM s JOIN p ON p.product_id = s.product_id
ORDER BY rev DESC NULLS LAST, s.product_id
LIMIT 10
