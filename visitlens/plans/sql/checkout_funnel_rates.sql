-- Step-to-step rates of the six-step checkout funnel, gsearch nonbrand sessions of 2012-08-05 to 2012-09-05.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
session_flags AS (
  SELECT s.website_session_id,
    MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS f_products,
    MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS f_mrfuzzy,
    MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS f_cart,
    MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS f_shipping,
    MAX(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS f_billing,
    MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS f_thankyou
  FROM website_sessions s
  JOIN pv p ON p.website_session_id = s.website_session_id
  WHERE s.created_at BETWEEN TIMESTAMP '2012-08-05 00:00:00' AND TIMESTAMP '2012-09-05 00:00:00' AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  GROUP BY s.website_session_id
),
counts AS (
  SELECT COUNT(*) AS n0, COUNT(*) FILTER (WHERE f_products = 1) AS n1, COUNT(*) FILTER (WHERE f_mrfuzzy = 1) AS n2, COUNT(*) FILTER (WHERE f_cart = 1) AS n3, COUNT(*) FILTER (WHERE f_shipping = 1) AS n4, COUNT(*) FILTER (WHERE f_billing = 1) AS n5, COUNT(*) FILTER (WHERE f_thankyou = 1) AS n6
  FROM session_flags
)
SELECT
  CAST((2 * CAST(n1 AS HUGEINT) * 10000 + (n0)) // (2 * NULLIF(n0, 0)) AS DOUBLE) / 100 AS to_products_rate,
  CAST((2 * CAST(n2 AS HUGEINT) * 10000 + (n1)) // (2 * NULLIF(n1, 0)) AS DOUBLE) / 100 AS to_mrfuzzy_rate,
  CAST((2 * CAST(n3 AS HUGEINT) * 10000 + (n2)) // (2 * NULLIF(n2, 0)) AS DOUBLE) / 100 AS to_cart_rate,
  CAST((2 * CAST(n4 AS HUGEINT) * 10000 + (n3)) // (2 * NULLIF(n3, 0)) AS DOUBLE) / 100 AS to_shipping_rate,
  CAST((2 * CAST(n5 AS HUGEINT) * 10000 + (n4)) // (2 * NULLIF(n4, 0)) AS DOUBLE) / 100 AS to_billing_rate,
  CAST((2 * CAST(n6 AS HUGEINT) * 10000 + (n5)) // (2 * NULLIF(n5, 0)) AS DOUBLE) / 100 AS to_thankyou_rate
FROM counts
