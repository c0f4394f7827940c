-- All-time sessions, distinct orders and orders per session by traffic source.
SELECT s.utm_source, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  CAST((2 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) * 10000 + COUNT(DISTINCT s.website_session_id)) // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS cvr
FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY s.utm_source
