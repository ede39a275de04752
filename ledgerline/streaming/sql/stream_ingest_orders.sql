-- The ingested orders: the distinct rows of shop_orders.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT DISTINCT * FROM shop_orders
