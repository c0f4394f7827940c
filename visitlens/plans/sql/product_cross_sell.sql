-- Orders with more than one item per month of order time and primary product.
WITH orders AS (SELECT DISTINCT * FROM web_orders)
SELECT strftime(created_at, '%Y-%m') AS years_months, primary_product_id,
  COUNT(*) AS orders,
  COUNT(*) FILTER (WHERE items_purchased > 1) AS cross_sell_orders,
  CAST((2 * CAST(COUNT(*) FILTER (WHERE items_purchased > 1) AS HUGEINT) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS cross_sell_rate
FROM orders
GROUP BY strftime(created_at, '%Y-%m'), primary_product_id
