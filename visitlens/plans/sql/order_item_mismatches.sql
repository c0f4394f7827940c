-- Orders whose number, price or cost of items differs, or that only one of the tables has.
WITH o AS (SELECT DISTINCT order_id, items_purchased, ROUND(price_usd * 100) AS price, ROUND(cogs_usd * 100) AS cogs FROM web_orders),
i AS (
  SELECT order_id, COUNT(*) AS n, SUM(price) AS price, SUM(cogs) AS cogs
  FROM (SELECT DISTINCT order_id, order_item_id, ROUND(price_usd * 100) AS price, ROUND(cogs_usd * 100) AS cogs FROM web_order_items) GROUP BY 1
)
SELECT COALESCE(o.order_id, i.order_id) AS order_id, items_purchased, COALESCE(n, 0) AS item_count, o.price / 100 AS order_price_usd,
  COALESCE(i.price, 0) / 100 AS items_price_usd, o.cogs / 100 AS order_cogs_usd, COALESCE(i.cogs, 0) / 100 AS items_cogs_usd
FROM o FULL JOIN i ON o.order_id = i.order_id
WHERE o.order_id IS NULL OR i.order_id IS NULL OR items_purchased <> n OR o.price <> i.price OR o.cogs <> i.cogs
