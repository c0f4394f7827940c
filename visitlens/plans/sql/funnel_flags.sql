-- Per session with views: 0/1 flags for each checkout step viewed, in any order.
SELECT website_session_id,
  MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS product_made_it,
  MAX(CASE WHEN pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mrfuzzy_made_it,
  MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_made_it,
  MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping_made_it,
  MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS billing_made_it,
  MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou_made_it
FROM website_pageviews GROUP BY website_session_id
