-- Child rows whose foreign key matches no parent.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT DISTINCT 'shop_orders.customer_id' AS relation, order_id AS key, customer_id AS missing_key FROM shop_orders
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items.order_id', order_item_id, order_id FROM order_items
 WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items.product_id', order_item_id, product_id FROM order_items
 WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
