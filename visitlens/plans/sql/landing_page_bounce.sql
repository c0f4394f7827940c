-- Bounce rate of every landing page, sessions started in January 2014.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
per_session AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS min_pageview_id, COUNT(*) AS views
  FROM pv p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE s.created_at BETWEEN TIMESTAMP '2014-01-01 00:00:00' AND TIMESTAMP '2014-02-01 00:00:00'
  GROUP BY p.website_session_id
)
SELECT p.pageview_url AS landing_page,
  COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE x.views = 1) AS bounced_sessions,
  CAST((2 * CAST(COUNT(*) FILTER (WHERE x.views = 1) AS HUGEINT) * 10000 + (COUNT(*))) // (2 * NULLIF(COUNT(*), 0)) AS DOUBLE) / 10000 AS bounce_rate
FROM per_session x
JOIN pv p ON p.website_pageview_id = x.min_pageview_id
GROUP BY p.pageview_url
