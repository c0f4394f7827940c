-- Clean pageviews: exact repeats once, ids with a NULL key, session or time or several versions dropped.
WITH distinct_rows AS (
  SELECT DISTINCT * FROM website_pageviews
  WHERE website_pageview_id IS NOT NULL AND website_session_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT * FROM distinct_rows
QUALIFY COUNT(*) OVER (PARTITION BY website_pageview_id) = 1
