-- One enriched row per session.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
views AS (
  SELECT website_session_id, COUNT(*) AS pageview_count, MIN(website_pageview_id) AS min_pageview_id
  FROM pv GROUP BY website_session_id
),
landings AS (
  SELECT v.website_session_id, v.pageview_count, p.pageview_url AS landing_page
  FROM views v JOIN pv p ON p.website_pageview_id = v.min_pageview_id
),
orders AS (
  SELECT website_session_id, COUNT(DISTINCT order_id) AS order_count FROM web_orders GROUP BY website_session_id
)
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.device_type, s.http_referer,
  CASE
    WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
    WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
    WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
  END AS channel_group,
  l.landing_page,
  COALESCE(l.pageview_count, 0) AS pageview_count,
  CAST(CASE WHEN l.pageview_count = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_bounce,
  COALESCE(o.order_count, 0) AS order_count
FROM website_sessions s
LEFT JOIN landings l ON l.website_session_id = s.website_session_id
LEFT JOIN orders o ON o.website_session_id = s.website_session_id
