-- Bounce rate of /home against /lander-1, gsearch nonbrand, views of 2012-06-19 to 2012-07-28.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
first_views AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS min_pageview_id
  FROM pv p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-28 00:00:00'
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
SELECT l.landing_page,
  COUNT(DISTINCT l.website_session_id) AS total_sessions,
  COUNT(DISTINCT CASE WHEN d.views = 1 THEN l.website_session_id END) AS bounced_sessions,
  CAST((2 * CAST(COUNT(DISTINCT CASE WHEN d.views = 1 THEN l.website_session_id END) AS HUGEINT) * 10000 + (COUNT(DISTINCT l.website_session_id))) // (2 * NULLIF(COUNT(DISTINCT l.website_session_id), 0)) AS DOUBLE) / 100 AS bounce_rate_percent
FROM landings l
JOIN depths d ON d.website_session_id = l.website_session_id
GROUP BY l.landing_page
