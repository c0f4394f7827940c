-- Monthly conversion of all traffic, 2012-03-01 to 2012-11-30.
SELECT strftime(s.created_at, '%Y-%m') AS years_months, 
  COUNT(DISTINCT s.website_session_id) AS session_count,
  COUNT(DISTINCT o.order_id) AS order_count,
  CAST((2 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) * 10000 + (COUNT(DISTINCT s.website_session_id))) // (2 * NULLIF(COUNT(DISTINCT s.website_session_id), 0)) AS DOUBLE) / 100 AS cvr_percent
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at BETWEEN TIMESTAMP '2012-03-01 00:00:00' AND TIMESTAMP '2012-11-30 00:00:00'
GROUP BY strftime(s.created_at, '%Y-%m')
