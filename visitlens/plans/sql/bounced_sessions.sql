-- Sessions with exactly one distinct view.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
singles AS (
  SELECT website_session_id FROM pv GROUP BY website_session_id HAVING COUNT(*) = 1
)
SELECT p.website_session_id, p.pageview_url AS landing_page, p.created_at AS viewed_at
FROM pv p JOIN singles s ON s.website_session_id = p.website_session_id
