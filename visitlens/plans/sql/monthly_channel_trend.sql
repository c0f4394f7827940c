-- Monthly conversion per raw source tag.
SELECT strftime(s.created_at, '%Y-%m') AS years_months, s.utm_source AS channel_type, 
  COUNT(DISTINCT s.website_session_id) AS session_count,
  COUNT(DISTINCT o.order_id) AS order_count,
  CAST((2 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) * 10000 + (COUNT(DISTINCT s.website_session_id))) // (2 * NULLIF(COUNT(DISTINCT s.website_session_id), 0)) AS DOUBLE) / 100 AS cvr_percent
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE TRUE
GROUP BY strftime(s.created_at, '%Y-%m'), s.utm_source
