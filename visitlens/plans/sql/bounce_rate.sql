-- All-time sessions, bounced sessions and bounce fraction per landing page (smallest view id).
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
per_session AS (
  SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id, COUNT(*) AS views
  FROM pv GROUP BY website_session_id
),
landed AS (
  SELECT s.website_session_id, p.pageview_url AS landing_page, s.views
  FROM per_session s JOIN pv p ON p.website_pageview_id = s.min_pageview_id
)
SELECT landing_page, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE views = 1) AS bounced_sessions,
  CAST((2 * CAST(COUNT(*) FILTER (WHERE views = 1) AS HUGEINT) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS bounce_rate
FROM landed GROUP BY landing_page
