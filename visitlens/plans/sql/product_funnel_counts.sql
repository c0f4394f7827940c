-- Short product funnel counts for sessions of January 2014.
WITH pv AS (
  SELECT DISTINCT * FROM website_pageviews
  WHERE pageview_url IN ('/lander-2', '/products', '/the-original-mr-fuzzy', '/cart')
),
session_flags AS (
  SELECT s.website_session_id,
    MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS f_products,
    MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS f_mrfuzzy,
    MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS f_cart
  FROM website_sessions s
  JOIN pv p ON p.website_session_id = s.website_session_id
  WHERE s.created_at BETWEEN TIMESTAMP '2014-01-01 00:00:00' AND TIMESTAMP '2014-02-01 00:00:00'
  GROUP BY s.website_session_id
),
counts AS (
  SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE f_products = 1) AS to_products, COUNT(*) FILTER (WHERE f_mrfuzzy = 1) AS to_mrfuzzy, COUNT(*) FILTER (WHERE f_cart = 1) AS to_cart
  FROM session_flags
)
SELECT sessions, to_products, to_mrfuzzy, to_cart FROM counts
