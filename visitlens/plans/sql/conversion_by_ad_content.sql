-- Sessions, orders and conversion per utm_content.
SELECT s.utm_content,
  COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS ords,
  CAST((2 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) * 10000 + (COUNT(DISTINCT s.website_session_id))) // (2 * NULLIF(COUNT(DISTINCT s.website_session_id), 0)) AS DOUBLE) / 10000 AS conversion_rate
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE TRUE
GROUP BY s.utm_content
