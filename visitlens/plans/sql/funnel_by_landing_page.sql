-- Checkout funnel counts per landing page, gsearch nonbrand sessions of 2012-06-19 to 2012-07-28.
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
  WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-28 00:00:00' AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  GROUP BY s.website_session_id
),
first_views AS (
  SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id FROM pv GROUP BY website_session_id
)
SELECT p.pageview_url AS landing_page,
  COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE f_products = 1) AS to_products, COUNT(*) FILTER (WHERE f_mrfuzzy = 1) AS to_mrfuzzy, COUNT(*) FILTER (WHERE f_cart = 1) AS to_cart, COUNT(*) FILTER (WHERE f_shipping = 1) AS to_shipping, COUNT(*) FILTER (WHERE f_billing = 1) AS to_billing, COUNT(*) FILTER (WHERE f_thankyou = 1) AS to_thankyou
FROM session_flags f
JOIN first_views m ON m.website_session_id = f.website_session_id
JOIN pv p ON p.website_pageview_id = m.min_pageview_id
GROUP BY p.pageview_url
