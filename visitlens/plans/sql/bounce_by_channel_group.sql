-- All-time bounce rate per channel group.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
depths AS (
  SELECT s.website_session_id, CASE
    WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
    WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
    WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
  END AS channel_group,
    COUNT(*) AS views
  FROM website_sessions s JOIN pv p ON p.website_session_id = s.website_session_id
  GROUP BY 1, 2
)
SELECT channel_group,
  COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE views = 1) AS bounced_sessions,
  CAST((2 * CAST(COUNT(*) FILTER (WHERE views = 1) AS HUGEINT) * 10000 + (COUNT(*))) // (2 * NULLIF(COUNT(*), 0)) AS DOUBLE) / 100 AS bounce_rate_percent
FROM depths GROUP BY channel_group
