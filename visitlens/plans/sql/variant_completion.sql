-- Per billing page over all time: sessions that viewed it and those that also reached the thank-you page.
WITH exposures AS (
  SELECT DISTINCT website_session_id,
    CASE WHEN pageview_url = '/billing' THEN 1 WHEN pageview_url = '/billing-2' THEN 2 END AS bill_version
  FROM website_pageviews WHERE pageview_url IN ('/billing', '/billing-2')
),
completed AS (SELECT DISTINCT website_session_id FROM website_pageviews WHERE pageview_url = '/thank-you-for-your-order')
SELECT CAST(e.bill_version AS INTEGER) AS bill_version, COUNT(*) AS total_sessions, COUNT(c.website_session_id) AS completed_sessions
FROM exposures e LEFT JOIN completed c ON c.website_session_id = e.website_session_id
GROUP BY e.bill_version
