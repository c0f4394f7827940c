-- Per-session checkout step flags, gsearch nonbrand sessions of 2012-06-19 to 2012-07-28.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews)
SELECT s.website_session_id,
    CAST(MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS INTEGER) AS product_made_it,
    CAST(MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS INTEGER) AS mrfuzzy_made_it,
    CAST(MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS INTEGER) AS cart_made_it,
    CAST(MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS INTEGER) AS shipping_made_it,
    CAST(MAX(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS INTEGER) AS billing_made_it,
    CAST(MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS INTEGER) AS thankyou_made_it
FROM website_sessions s
JOIN pv p ON p.website_session_id = s.website_session_id
WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-28 00:00:00' AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
GROUP BY s.website_session_id
