-- Completed orders by number of distinct lines.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
s AS (SELECT o.order_id, count(DISTINCT i.order_item_id) AS lines_per_order
      FROM o JOIN i ON i.order_id = o.order_id WHERE o.status IN ('Delivered', 'Shipped') GROUP BY 1)
SELECT lines_per_order, count(*) AS orders FROM s GROUP BY 1
