-- Key values held by more than one row.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT 'customers' AS table_name, customer_id AS key, count(*) AS n_rows FROM customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM products WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', order_id, count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_item_id, count(*) FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
