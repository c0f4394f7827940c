-- All-time sessions with views and how many reached each checkout step.
WITH steps AS (
  SELECT website_session_id,
    MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS f1,
    MAX(CASE WHEN pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS f2,
    MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS f3,
    MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS f4,
    MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS f5,
    MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS f6
  FROM website_pageviews GROUP BY website_session_id
)
SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE f1 = 1) AS to_products, COUNT(*) FILTER (WHERE f2 = 1) AS to_mrfuzzy,
  COUNT(*) FILTER (WHERE f3 = 1) AS to_cart, COUNT(*) FILTER (WHERE f4 = 1) AS to_shipping,
  COUNT(*) FILTER (WHERE f5 = 1) AS to_billing, COUNT(*) FILTER (WHERE f6 = 1) AS to_thankyou
FROM steps
