-- Distinct views per URL over all pageviews.
SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS views FROM website_pageviews GROUP BY pageview_url
