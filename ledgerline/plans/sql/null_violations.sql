-- Null counts of columns that hold nulls.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT * FROM (
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS n_nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'name' AS column_name, count(*) - count(name) AS n_nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, count(*) - count(email) AS n_nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'signup_date' AS column_name, count(*) - count(signup_date) AS n_nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'region' AS column_name, count(*) - count(region) AS n_nulls FROM customers
UNION ALL SELECT 'customers' AS table_name, 'segment' AS column_name, count(*) - count(segment) AS n_nulls FROM customers
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS n_nulls FROM products
UNION ALL SELECT 'products' AS table_name, 'name' AS column_name, count(*) - count(name) AS n_nulls FROM products
UNION ALL SELECT 'products' AS table_name, 'category' AS column_name, count(*) - count(category) AS n_nulls FROM products
UNION ALL SELECT 'products' AS table_name, 'sub_category' AS column_name, count(*) - count(sub_category) AS n_nulls FROM products
UNION ALL SELECT 'products' AS table_name, 'price' AS column_name, count(*) - count(price) AS n_nulls FROM products
UNION ALL SELECT 'products' AS table_name, 'cost' AS column_name, count(*) - count(cost) AS n_nulls FROM products
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_nulls FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS n_nulls FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) - count(order_date) AS n_nulls FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'status' AS column_name, count(*) - count(status) AS n_nulls FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'shipping_cost' AS column_name, count(*) - count(shipping_cost) AS n_nulls FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'recorded_at' AS column_name, count(*) - count(recorded_at) AS n_nulls FROM shop_orders
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) - count(order_item_id) AS n_nulls FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS n_nulls FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS n_nulls FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) - count(quantity) AS n_nulls FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) - count(unit_price) AS n_nulls FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'discount' AS column_name, count(*) - count(discount) AS n_nulls FROM order_items
) WHERE n_nulls > 0
