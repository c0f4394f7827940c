-- Landing page of every session with views: the URL of its smallest view id.
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
firsts AS (SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id FROM pv GROUP BY website_session_id)
SELECT f.website_session_id, f.min_pageview_id, p.pageview_url AS landing_page
FROM firsts f JOIN pv p ON p.website_pageview_id = f.min_pageview_id
