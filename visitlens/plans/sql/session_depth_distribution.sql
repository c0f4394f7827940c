-- Number of sessions per number of pages viewed (0 included).
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
depths AS (
  SELECT s.website_session_id, COUNT(p.website_pageview_id) AS pages_viewed
  FROM website_sessions s LEFT JOIN pv p ON p.website_session_id = s.website_session_id
  GROUP BY s.website_session_id
)
SELECT pages_viewed, COUNT(*) AS sessions FROM depths GROUP BY pages_viewed
