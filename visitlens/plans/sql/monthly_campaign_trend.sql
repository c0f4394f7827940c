-- Monthly gsearch conversion split by campaign.
SELECT strftime(s.created_at, '%Y-%m') AS years_months, s.utm_campaign AS utm_campaign, 
  COUNT(DISTINCT s.website_session_id) AS session_count,
  COUNT(DISTINCT o.order_id) AS order_count,
  CAST((2 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) * 1000000 + (COUNT(DISTINCT s.website_session_id))) // (2 * NULLIF(COUNT(DISTINCT s.website_session_id), 0)) AS DOUBLE) / 10000 AS cvr
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.utm_source = 'gsearch'
GROUP BY strftime(s.created_at, '%Y-%m'), s.utm_campaign
