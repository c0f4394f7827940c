-- Runs of equal prices in each product's sales.
WITH once AS (SELECT DISTINCT product_id, is_primary_item, order_item_id, created_at, ROUND(price_usd * 100) AS cents FROM web_order_items),
placed AS (
  SELECT *, ROW_NUMBER() OVER w - ROW_NUMBER() OVER (PARTITION BY product_id, is_primary_item, cents ORDER BY created_at, order_item_id) AS island
  FROM once WINDOW w AS (PARTITION BY product_id, is_primary_item ORDER BY created_at, order_item_id)
),
periods AS (
  SELECT product_id, is_primary_item, cents / 100 AS price_usd, MIN((created_at, order_item_id)) AS key, MIN(created_at) AS first_sold_at, MAX(created_at) AS last_sold_at, COUNT(*) AS items
  FROM placed GROUP BY product_id, is_primary_item, cents, island
)
SELECT product_id, is_primary_item, ROW_NUMBER() OVER (PARTITION BY product_id, is_primary_item ORDER BY key) AS period_number, price_usd, first_sold_at, last_sold_at, items
FROM periods
