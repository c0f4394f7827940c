-- Clean orders: exact repeats once, ids with a NULL key or time or several versions dropped.
WITH distinct_rows AS (
  SELECT DISTINCT * FROM web_orders
  WHERE order_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT * FROM distinct_rows
QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1
