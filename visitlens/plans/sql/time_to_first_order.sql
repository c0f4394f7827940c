-- Kaplan-Meier by channel, with the visitors at risk counted anew for every day.
WITH seen AS (
  SELECT user_id, MIN((created_at, website_session_id)) AS key FROM website_sessions GROUP BY 1
),
visitor AS (
  SELECT s.user_id, s.created_at AS seen_at,
    CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
      WHEN utm_campaign IN ('nonbrand', 'brand') THEN 'paid_' || utm_campaign
      WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in' END AS channel_group,
    (SELECT MIN(created_at) FROM web_orders o WHERE o.user_id = s.user_id) AS bought_at
  FROM website_sessions s JOIN seen ON s.user_id = seen.user_id AND (s.created_at, s.website_session_id) = seen.key
),
watched AS (
  SELECT channel_group, bought_at IS NOT NULL AS bought,
    FLOOR(EPOCH(COALESCE(bought_at, (SELECT MAX(t) FROM (SELECT created_at AS t FROM website_sessions UNION ALL SELECT created_at FROM web_orders))) - seen_at) / 86400)::INT AS days
  FROM visitor WHERE bought_at IS NULL OR bought_at >= seen_at
),
steps AS (
  SELECT a.channel_group, a.days, COUNT(*) AS at_risk, COUNT(*) FILTER (b.bought AND b.days = a.days) AS first_orders
  FROM (SELECT DISTINCT channel_group, days FROM watched WHERE bought) a
  JOIN watched b ON a.channel_group IS NOT DISTINCT FROM b.channel_group AND b.days >= a.days GROUP BY 1, 2
)
SELECT *, PRODUCT(1 - first_orders / at_risk) OVER (PARTITION BY channel_group ORDER BY days) AS undecided_share FROM steps
