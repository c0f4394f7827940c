-- Clean order items: exact repeats once, ids with a NULL key, order or time or several versions dropped.
WITH distinct_rows AS (
  SELECT DISTINCT * FROM web_order_items
  WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT * FROM distinct_rows
QUALIFY COUNT(*) OVER (PARTITION BY order_item_id) = 1
