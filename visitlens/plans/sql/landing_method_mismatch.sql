-- Sessions whose first view by id is later than their earliest view.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id, MIN(created_at) AS earliest_time
  FROM pv GROUP BY website_session_id
),
ties AS (
  SELECT f.website_session_id, COUNT(*) AS earliest_pages
  FROM firsts f JOIN pv p ON p.website_session_id = f.website_session_id AND p.created_at = f.earliest_time
  GROUP BY f.website_session_id
)
SELECT f.website_session_id,
  p.pageview_url AS id_landing_page,
  p.created_at AS id_landing_time,
  f.earliest_time,
  t.earliest_pages
FROM firsts f
JOIN pv p ON p.website_pageview_id = f.min_pageview_id
JOIN ties t ON t.website_session_id = f.website_session_id
WHERE p.created_at > f.earliest_time
