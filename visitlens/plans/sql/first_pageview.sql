-- First view by id, its URL, the earliest view time and its Monday, per session.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id, MIN(created_at) AS first_view_at
  FROM pv GROUP BY website_session_id
)
SELECT f.website_session_id, f.min_pageview_id, p.pageview_url AS landing_page, f.first_view_at,
  CAST(date_trunc('week', f.first_view_at) AS DATE) AS week_start
FROM firsts f JOIN pv p ON p.website_pageview_id = f.min_pageview_id
