-- All-time checkout step percentages, each step over the one before.
WITH steps AS (
  SELECT website_session_id,
    MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS f1,
    MAX(CASE WHEN pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS f2,
    MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS f3,
    MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS f4,
    MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS f5,
    MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS f6
  FROM website_pageviews GROUP BY website_session_id
),
counts AS (
  SELECT COUNT(*) AS n0, COUNT(*) FILTER (WHERE f1 = 1) AS n1, COUNT(*) FILTER (WHERE f2 = 1) AS n2,
    COUNT(*) FILTER (WHERE f3 = 1) AS n3, COUNT(*) FILTER (WHERE f4 = 1) AS n4,
    COUNT(*) FILTER (WHERE f5 = 1) AS n5, COUNT(*) FILTER (WHERE f6 = 1) AS n6
  FROM steps
)
SELECT n0 AS sessions,
  CAST((2 * CAST(n1 AS HUGEINT) * 10000 + n0) // (2 * NULLIF(n0, 0)) AS DOUBLE) / 100 AS to_products_rate,
  CAST((2 * CAST(n2 AS HUGEINT) * 10000 + n1) // (2 * NULLIF(n1, 0)) AS DOUBLE) / 100 AS to_mrfuzzy_rate,
  CAST((2 * CAST(n3 AS HUGEINT) * 10000 + n2) // (2 * NULLIF(n2, 0)) AS DOUBLE) / 100 AS to_cart_rate,
  CAST((2 * CAST(n4 AS HUGEINT) * 10000 + n3) // (2 * NULLIF(n3, 0)) AS DOUBLE) / 100 AS to_shipping_rate,
  CAST((2 * CAST(n5 AS HUGEINT) * 10000 + n4) // (2 * NULLIF(n4, 0)) AS DOUBLE) / 100 AS to_billing_rate,
  CAST((2 * CAST(n6 AS HUGEINT) * 10000 + n5) // (2 * NULLIF(n5, 0)) AS DOUBLE) / 100 AS to_thankyou_rate
FROM counts
