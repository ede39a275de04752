-- Earliest and latest order date.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM shop_orders
