-- Chains of views through the checkout steps, each with the latest start that leads there.
WITH v AS (
  SELECT DISTINCT website_session_id AS sid, created_at AS t, website_pageview_id AS id,
    CASE pageview_url WHEN '/products' THEN 1 WHEN '/the-original-mr-fuzzy' THEN 2 WHEN '/cart' THEN 3 WHEN '/shipping' THEN 4
      WHEN '/billing' THEN 5 WHEN '/billing-2' THEN 5 WHEN '/thank-you-for-your-order' THEN 6 END AS step
  FROM website_pageviews
),
c1 AS (SELECT sid, t, id, t AS start FROM v WHERE step = 1),
c2 AS (SELECT v.sid, v.t, v.id, MAX(start) AS start FROM v JOIN c1 c ON v.sid = c.sid AND (v.t, v.id) > (c.t, c.id) AND v.t <= start + INTERVAL 30 MINUTE WHERE step = 2 GROUP BY ALL),
c3 AS (SELECT v.sid, v.t, v.id, MAX(start) AS start FROM v JOIN c2 c ON v.sid = c.sid AND (v.t, v.id) > (c.t, c.id) AND v.t <= start + INTERVAL 30 MINUTE WHERE step = 3 GROUP BY ALL),
c4 AS (SELECT v.sid, v.t, v.id, MAX(start) AS start FROM v JOIN c3 c ON v.sid = c.sid AND (v.t, v.id) > (c.t, c.id) AND v.t <= start + INTERVAL 30 MINUTE WHERE step = 4 GROUP BY ALL),
c5 AS (SELECT v.sid, v.t, v.id, MAX(start) AS start FROM v JOIN c4 c ON v.sid = c.sid AND (v.t, v.id) > (c.t, c.id) AND v.t <= start + INTERVAL 30 MINUTE WHERE step = 5 GROUP BY ALL),
c6 AS (SELECT v.sid, v.t, v.id, MAX(start) AS start FROM v JOIN c5 c ON v.sid = c.sid AND (v.t, v.id) > (c.t, c.id) AND v.t <= start + INTERVAL 30 MINUTE WHERE step = 6 GROUP BY ALL),
n AS (
  SELECT 0 AS k, '' AS step, COUNT(DISTINCT sid) AS sessions FROM v
  UNION ALL SELECT 1, 'products', COUNT(DISTINCT sid) FROM c1
  UNION ALL SELECT 2, 'mrfuzzy', COUNT(DISTINCT sid) FROM c2
  UNION ALL SELECT 3, 'cart', COUNT(DISTINCT sid) FROM c3
  UNION ALL SELECT 4, 'shipping', COUNT(DISTINCT sid) FROM c4
  UNION ALL SELECT 5, 'billing', COUNT(DISTINCT sid) FROM c5
  UNION ALL SELECT 6, 'thankyou', COUNT(DISTINCT sid) FROM c6
)
SELECT a.k AS step_number, a.step, a.sessions, FLOOR((20000 * a.sessions + b.sessions)::HUGEINT // NULLIF(2 * b.sessions, 0)) / 100 AS rate_percent
FROM n a JOIN n b ON a.k = b.k + 1
