-- Sessions with pageviews but no row in website_sessions.
SELECT p.website_session_id,
  COUNT(DISTINCT p.website_pageview_id) AS pageviews,
  MIN(p.created_at) AS first_view_at,
  MAX(p.created_at) AS last_view_at
FROM website_pageviews p
WHERE p.website_session_id NOT IN (SELECT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL)
GROUP BY p.website_session_id
