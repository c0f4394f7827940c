-- Billing page test: exposed sessions per billing page and those reaching the thank-you page.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
exposures AS (
  SELECT DISTINCT website_session_id,
    CASE WHEN pageview_url = '/billing' THEN 1 WHEN pageview_url = '/billing-2' THEN 2 END AS bill_version
  FROM pv
  WHERE pageview_url IN ('/billing', '/billing-2')
    AND created_at <= TIMESTAMP '2012-11-10 00:00:00'
    AND website_pageview_id >= 53550
),
completed AS (
  SELECT DISTINCT website_session_id FROM pv WHERE pageview_url = '/thank-you-for-your-order'
),
counts AS (
  SELECT e.bill_version, COUNT(*) AS t, COUNT(c.website_session_id) AS c
  FROM exposures e
  LEFT JOIN completed c ON c.website_session_id = e.website_session_id
  GROUP BY e.bill_version
)
SELECT CAST(bill_version AS INTEGER) AS bill_version,
  t AS total_sessions,
  c AS completed_sessions,
  CAST((2 * CAST(CAST(t AS HUGEINT) * t - c AS HUGEINT) * 10000 + (t)) // (2 * NULLIF(t, 0)) AS DOUBLE) / 10000 AS bounce_rate_percent,
  CAST((2 * CAST(t - c AS HUGEINT) * 10000 + (t)) // (2 * NULLIF(t, 0)) AS DOUBLE) / 100 AS abandon_rate_percent
FROM counts
