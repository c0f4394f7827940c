-- Orders, items, revenue and margin per month of order time and primary product.
WITH orders AS (SELECT DISTINCT * FROM web_orders)
SELECT strftime(created_at, '%Y-%m') AS years_months, primary_product_id,
  COUNT(*) AS orders,
  CAST(SUM(items_purchased) AS BIGINT) AS items,
  CAST(SUM(CAST(price_usd AS DECIMAL(38, 2))) AS DOUBLE) AS revenue,
  CAST(SUM(CAST(price_usd AS DECIMAL(38, 2))) - SUM(CAST(cogs_usd AS DECIMAL(38, 2))) AS DOUBLE) AS margin
FROM orders
GROUP BY strftime(created_at, '%Y-%m'), primary_product_id
