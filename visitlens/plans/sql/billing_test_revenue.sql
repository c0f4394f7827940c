-- Revenue per exposed session for /billing (1) and /billing-2 (2).
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
orders AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
exposures AS (
  SELECT DISTINCT website_session_id,
    CASE WHEN pageview_url = '/billing' THEN 1 WHEN pageview_url = '/billing-2' THEN 2 END AS bill_version
  FROM pv
  WHERE pageview_url IN ('/billing', '/billing-2')
    AND created_at BETWEEN TIMESTAMP '2012-09-10 00:00:00' AND TIMESTAMP '2012-11-10 00:00:00'
),
totals AS (
  SELECT e.bill_version,
    COUNT(DISTINCT e.website_session_id) AS sessions,
    COUNT(DISTINCT o.order_id) AS orders,
    COALESCE(SUM(CAST(o.price_usd AS DECIMAL(38, 2))), 0) AS revenue
  FROM exposures e
  LEFT JOIN orders o ON o.website_session_id = e.website_session_id
  GROUP BY e.bill_version
)
SELECT CAST(bill_version AS INTEGER) AS bill_version, sessions, orders, CAST(revenue AS DOUBLE) AS revenue,
  CAST((2 * CAST(revenue * 100 AS HUGEINT) + sessions) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS revenue_per_billing_session
FROM totals
