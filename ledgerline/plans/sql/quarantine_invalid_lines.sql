-- Order lines breaking a rule, with the first failed rule.
-- DuckDB dialect; tables are registered as views under their own names.
WITH i AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT i.order_item_id, i.order_id, i.product_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'orphan_order'
                  WHEN i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
                  WHEN i.quantity IS NULL OR i.quantity < 1 THEN 'bad_quantity'
                  WHEN i.discount IS NULL OR i.discount < 0 OR i.discount >= 1 THEN 'bad_discount'
                  WHEN i.unit_price IS NULL OR i.unit_price < 0 THEN 'bad_price' END AS reason
      FROM i)
SELECT * FROM t WHERE reason IS NOT NULL
