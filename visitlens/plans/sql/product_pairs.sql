-- Orders by first and added product, over all orders with that first product.
WITH first AS (SELECT DISTINCT order_id, product_id AS first_product_id FROM web_order_items WHERE is_primary_item = 1),
added AS (SELECT DISTINCT order_id, product_id AS added_product_id FROM web_order_items WHERE is_primary_item = 0)
SELECT first_product_id, added_product_id, COUNT(*) AS orders,
  ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM first f WHERE f.first_product_id = first.first_product_id), 2)::DOUBLE AS share_percent
FROM first JOIN added USING (order_id) GROUP BY 1, 2
