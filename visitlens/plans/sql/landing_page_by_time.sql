-- Every view at its session's earliest view time, ties kept.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
earliest AS (
  SELECT website_session_id, MIN(created_at) AS landing_time FROM pv WHERE created_at IS NOT NULL GROUP BY website_session_id
)
SELECT p.website_session_id, e.landing_time, p.pageview_url AS landing_page
FROM pv p JOIN earliest e ON e.website_session_id = p.website_session_id AND e.landing_time = p.created_at
