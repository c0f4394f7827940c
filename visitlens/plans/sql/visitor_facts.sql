-- One row per visitor found in sessions or orders.
WITH visits AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS n FROM website_sessions
),
people AS (SELECT user_id FROM website_sessions UNION SELECT user_id FROM web_orders)
SELECT p.user_id, v.website_session_id AS first_session_id, v.created_at AS first_seen_at,
  CASE
    WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN v.user_id IS NOT NULL AND utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
  END AS first_channel_group,
  (SELECT MAX(created_at) FROM website_sessions s WHERE s.user_id = p.user_id) AS last_seen_at,
  (SELECT COUNT(*) FROM website_sessions s WHERE s.user_id = p.user_id) AS session_count,
  (SELECT COUNT(DISTINCT order_id) FROM web_orders o WHERE o.user_id = p.user_id) AS order_count,
  COALESCE((SELECT SUM(c) FROM (SELECT DISTINCT order_id, user_id, price_usd::DECIMAL(18, 2) AS c FROM web_orders) o WHERE o.user_id = p.user_id), 0)::DOUBLE AS revenue_usd,
  (SELECT MIN(created_at) FROM web_orders o WHERE o.user_id = p.user_id) AS first_order_at
FROM people p LEFT JOIN visits v ON v.user_id = p.user_id AND v.n = 1
