-- Distinct pageviews per session that has pageviews.
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pvc
FROM website_pageviews
GROUP BY website_session_id
