-- Monthly conversion per channel group.
SELECT strftime(s.created_at, '%Y-%m') AS years_months, CASE
    WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
    WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
    WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
  END AS channel_group, 
  COUNT(DISTINCT s.website_session_id) AS session_count,
  COUNT(DISTINCT o.order_id) AS order_count,
  CAST((2 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) * 10000 + (COUNT(DISTINCT s.website_session_id))) // (2 * NULLIF(COUNT(DISTINCT s.website_session_id), 0)) AS DOUBLE) / 100 AS cvr_percent
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE TRUE
GROUP BY strftime(s.created_at, '%Y-%m'), CASE
    WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
    WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
    WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
  END
