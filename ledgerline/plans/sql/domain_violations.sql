-- Stored values outside documented domains.
-- DuckDB dialect; tables are registered as views under their own names.
WITH c AS (SELECT DISTINCT * FROM customers), p AS (SELECT DISTINCT * FROM products),
     o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
v AS (
  SELECT 'customers' AS table_name, 'region' AS column_name, region AS bad_value FROM c
   WHERE region NOT IN ('Pacific', 'Mountain', 'Central', 'Northeast', 'Southeast')
  UNION ALL SELECT 'customers', 'segment', segment FROM c WHERE segment NOT IN ('Premium', 'Standard', 'Value')
  UNION ALL SELECT 'shop_orders', 'status', status FROM o
   WHERE status NOT IN ('Delivered', 'Shipped', 'Cancelled', 'Returned', 'Processing')
  UNION ALL SELECT 'products', 'category', category FROM p
   WHERE category NOT IN ('Kitchen', 'Outdoor', 'Office', 'Toys & Games', 'Wellness', 'Electronics')
  UNION ALL SELECT 'products', 'price', CAST(price AS VARCHAR) FROM p WHERE price < 0
  UNION ALL SELECT 'products', 'cost', CAST(cost AS VARCHAR) FROM p WHERE cost < 0
  UNION ALL SELECT 'shop_orders', 'shipping_cost', CAST(shipping_cost AS VARCHAR) FROM o WHERE shipping_cost < 0
  UNION ALL SELECT 'order_items', 'unit_price', CAST(unit_price AS VARCHAR) FROM i WHERE unit_price < 0
  UNION ALL SELECT 'order_items', 'quantity', CAST(quantity AS VARCHAR) FROM i WHERE quantity < 1
  UNION ALL SELECT 'order_items', 'discount', CAST(discount AS VARCHAR) FROM i WHERE discount < 0 OR discount >= 1)
SELECT table_name, column_name, bad_value, count(*) AS n_rows FROM v GROUP BY 1, 2, 3
