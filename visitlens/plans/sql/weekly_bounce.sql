-- Weekly (Monday) bounce rate of gsearch nonbrand sessions landing on /home or /lander-1.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
first_views AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS min_pageview_id,
    CAST(date_trunc('week', MIN(p.created_at)) AS DATE) AS week_start
  FROM pv p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.created_at BETWEEN TIMESTAMP '2012-06-01 00:00:00' AND TIMESTAMP '2012-08-31 00:00:00'
    AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  GROUP BY p.website_session_id
),
landings AS (
  SELECT f.*, p.pageview_url AS landing_page
  FROM first_views f
  JOIN pv p ON p.website_pageview_id = f.min_pageview_id
  WHERE p.pageview_url IN ('/home', '/lander-1')
),
depths AS (
  SELECT l.website_session_id, COUNT(DISTINCT p.website_pageview_id) AS views
  FROM landings l
  JOIN pv p ON p.website_session_id = l.website_session_id
  GROUP BY l.website_session_id
)
SELECT l.week_start,
  COUNT(*) AS total_sessions,
  COUNT(*) FILTER (WHERE d.views = 1) AS bounced_sessions,
  CAST((2 * CAST(COUNT(*) FILTER (WHERE d.views = 1) AS HUGEINT) * 10000 + (COUNT(*))) // (2 * NULLIF(COUNT(*), 0)) AS DOUBLE) / 100 AS bounce_rate_percent
FROM landings l
JOIN depths d ON d.website_session_id = l.website_session_id
GROUP BY l.week_start
