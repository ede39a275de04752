-- Rows in, distinct rows out and rows removed per table.
-- DuckDB dialect; tables are registered as views under their own names.
WITH a AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_out
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)))
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_removed FROM a
