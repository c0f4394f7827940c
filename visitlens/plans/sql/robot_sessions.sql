-- Long sessions of many views, with statistics of the gaps between their views.
WITH once AS (SELECT DISTINCT website_session_id, website_pageview_id, created_at FROM website_pageviews),
gaps AS (
  SELECT website_session_id, created_at, EPOCH(created_at - LAG(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at)) AS gap FROM once
)
SELECT website_session_id, COUNT(*) AS views, MIN(created_at) AS first_view_at, MAX(created_at) AS last_view_at,
  AVG(gap) AS mean_gap_seconds, STDDEV_POP(gap) AS gap_stddev_seconds, MAX(gap) AS longest_gap_seconds
FROM gaps GROUP BY 1 HAVING COUNT(*) >= 100 AND MAX(created_at) >= MIN(created_at) + INTERVAL 24 HOUR
