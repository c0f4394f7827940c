-- Distinct source, campaign and referer combinations before 2012-12-23.
SELECT DISTINCT utm_source, utm_campaign, http_referer
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-12-23 00:00:00'
