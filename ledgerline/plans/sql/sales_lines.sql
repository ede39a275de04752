-- Unfiltered dashboard line set with per-line rounded revenue.
-- DuckDB dialect; tables are registered as views under their own names.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT * FROM customers), p AS (SELECT * FROM products),
b AS (SELECT o.order_id, o.customer_id, o.order_date, o.status, i.order_item_id, i.product_id, i.quantity,
             i.unit_price, i.discount, p.category, p.sub_category, p.price, p.cost, c.region, c.segment,
             i.quantity * i.unit_price * (1 - i.discount) AS rev, round(i.quantity * i.unit_price * (1 - i.discount), 2) AS line_revenue
      FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id JOIN c ON c.customer_id = o.customer_id
      WHERE o.status IN ('Delivered', 'Shipped'))
SELECT order_id, customer_id, order_date, status, order_item_id, product_id, quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(discount AS DOUBLE) AS discount, category, sub_category, CAST(price AS DOUBLE) AS price, CAST(cost AS DOUBLE) AS cost,
       region, segment, CAST(line_revenue AS DOUBLE) AS line_revenue
FROM b
