-- Distinct pageviews per URL as stored.
SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS pvc
FROM website_pageviews
GROUP BY pageview_url
