-- Rows written per analytics table: the distinct rows of each raw table.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT 'customers' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'shop_orders', count(*) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'order_items', count(*) FROM (SELECT DISTINCT * FROM order_items)
