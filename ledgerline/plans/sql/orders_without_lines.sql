-- Orders no order line refers to.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT DISTINCT order_id, status, order_date FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
