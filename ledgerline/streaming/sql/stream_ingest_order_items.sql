-- The ingested lines: the distinct rows of order_items.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT DISTINCT * FROM order_items
