-- Order lines priced differently from the catalogue.
-- DuckDB dialect; tables are registered as views under their own names.
SELECT DISTINCT i.order_item_id, i.product_id, CAST(i.unit_price AS DOUBLE) AS unit_price, CAST(p.price AS DOUBLE) AS price,
       CAST(i.unit_price - p.price AS DOUBLE) AS difference
FROM order_items i JOIN products p ON p.product_id = i.product_id
WHERE i.unit_price <> p.price
