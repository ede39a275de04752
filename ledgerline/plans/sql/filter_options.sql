-- Selectable region and category values.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT DISTINCT 'region' AS dimension, region AS value FROM customers WHERE region IS NOT NULL
UNION ALL
SELECT DISTINCT 'category', category FROM products WHERE category IS NOT NULL
