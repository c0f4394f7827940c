-- All-time checkout funnel counts per device; either billing page is the billing step.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
session_flags AS (
  SELECT s.website_session_id, s.device_type,
    MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS f_products,
    MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS f_mrfuzzy,
    MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS f_cart,
    MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS f_shipping,
    MAX(CASE WHEN p.pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS f_billing,
    MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS f_thankyou
  FROM website_sessions s
  JOIN pv p ON p.website_session_id = s.website_session_id
  GROUP BY s.website_session_id, s.device_type
)
SELECT device_type,
  COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE f_products = 1) AS to_products, COUNT(*) FILTER (WHERE f_mrfuzzy = 1) AS to_mrfuzzy, COUNT(*) FILTER (WHERE f_cart = 1) AS to_cart, COUNT(*) FILTER (WHERE f_shipping = 1) AS to_shipping, COUNT(*) FILTER (WHERE f_billing = 1) AS to_billing, COUNT(*) FILTER (WHERE f_thankyou = 1) AS to_thankyou
FROM session_flags
GROUP BY device_type
