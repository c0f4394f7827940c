-- Sessions per entry page, entry = smallest pageview id of the session.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
first_views AS (
  SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id FROM pv GROUP BY website_session_id
)
SELECT COUNT(DISTINCT f.website_session_id) AS hit_count, p.pageview_url AS landing_page
FROM first_views f
JOIN pv p ON p.website_pageview_id = f.min_pageview_id
GROUP BY p.pageview_url
