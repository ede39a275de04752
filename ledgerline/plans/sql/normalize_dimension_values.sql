-- Mapping of non-canonical coded values.
-- DuckDB dialect; tables are registered as views under their own names.
WITH v AS (
  SELECT DISTINCT 'customers' AS table_name, 'region' AS column_name, customer_id AS k, region AS raw_value, ['Pacific', 'Mountain', 'Central', 'Northeast', 'Southeast'] AS dom FROM customers
  UNION ALL SELECT DISTINCT 'customers', 'segment', customer_id, segment, ['Premium', 'Standard', 'Value'] FROM customers
  UNION ALL SELECT DISTINCT 'shop_orders', 'status', order_id, status, ['Delivered', 'Shipped', 'Cancelled', 'Returned', 'Processing'] FROM shop_orders
  UNION ALL SELECT DISTINCT 'products', 'category', product_id, category, ['Kitchen', 'Outdoor', 'Office', 'Toys & Games', 'Wellness', 'Electronics'] FROM products),
w AS (SELECT * FROM v WHERE raw_value IS NOT NULL AND NOT list_contains(dom, raw_value))
SELECT table_name, column_name, raw_value,
       list_filter(dom, lambda d: lower(d) = lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')))[1] AS canonical_value,
       count(*) AS n_rows
FROM w GROUP BY table_name, column_name, raw_value, dom
