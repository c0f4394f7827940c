-- Revenue per session of /home and /lander-1, gsearch nonbrand, views of 2012-06-19 to 2012-07-28.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
orders AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
first_views AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS min_pageview_id
  FROM pv p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-28 00:00:00'
    AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  GROUP BY p.website_session_id
),
landings AS (
  SELECT f.website_session_id, p.pageview_url AS landing_page
  FROM first_views f JOIN pv p ON p.website_pageview_id = f.min_pageview_id
  WHERE p.pageview_url IN ('/home', '/lander-1')
),
totals AS (
  SELECT l.landing_page,
    COUNT(DISTINCT l.website_session_id) AS sessions,
    COUNT(DISTINCT o.order_id) AS orders,
    COALESCE(SUM(CAST(o.price_usd AS DECIMAL(38, 2))), 0) AS revenue
  FROM landings l
  LEFT JOIN orders o ON o.website_session_id = l.website_session_id
  GROUP BY l.landing_page
)
SELECT landing_page, sessions, orders, CAST(revenue AS DOUBLE) AS revenue,
  CAST((2 * CAST(revenue * 100 AS HUGEINT) + sessions) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS revenue_per_session
FROM totals
