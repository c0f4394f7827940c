-- Conversions of the old and the new page in both tests.
WITH landed AS (
  SELECT website_session_id AS sid, ARG_MIN(pageview_url, website_pageview_id) AS page FROM website_pageviews
  WHERE created_at BETWEEN '2012-06-19' AND '2012-07-28' GROUP BY 1
),
exposed AS (
  SELECT 'lander' AS test, sid, page = '/lander-1' AS is_new, sid IN (SELECT website_session_id FROM web_orders WHERE website_session_id IS NOT NULL) AS done
  FROM landed JOIN website_sessions s ON s.website_session_id = sid
  WHERE page IN ('/home', '/lander-1') AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
  UNION ALL
  SELECT 'billing', website_session_id, MAX(pageview_url) = '/billing-2',
    website_session_id IN (SELECT website_session_id FROM website_pageviews WHERE pageview_url = '/thank-you-for-your-order')
  FROM website_pageviews
  WHERE pageview_url IN ('/billing', '/billing-2') AND created_at BETWEEN '2012-09-10' AND '2012-11-10'
  GROUP BY website_session_id HAVING COUNT(DISTINCT pageview_url) = 1
),
counts AS (
  SELECT test, COUNT(*) FILTER (NOT is_new) AS old_sessions, COUNT(*) FILTER (NOT is_new AND done) AS old_converted,
    COUNT(*) FILTER (is_new) AS new_sessions, COUNT(*) FILTER (is_new AND done) AS new_converted,
    (old_converted + new_converted) / NULLIF(old_sessions + new_sessions, 0) AS p
  FROM exposed GROUP BY 1
)
SELECT * EXCLUDE (p), (new_converted / NULLIF(new_sessions, 0) - old_converted / NULLIF(old_sessions, 0))
  / NULLIF(SQRT(p * (1 - p) * (1 / NULLIF(new_sessions, 0) + 1 / NULLIF(old_sessions, 0))), 0) AS z_score
FROM counts
