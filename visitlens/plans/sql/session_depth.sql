-- Distinct views of every session that has views.
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageview_count
FROM website_pageviews GROUP BY website_session_id
