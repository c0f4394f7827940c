-- Views per step from a page to the next of its session, over whole sessions in order of time.
WITH distinct_views AS (SELECT DISTINCT * FROM website_pageviews),
steps AS (
  SELECT pageview_url,
    LEAD(pageview_url) OVER w AS next_url,
    (LEAD(website_pageview_id) OVER w IS NULL)::INT AS is_exit
  FROM distinct_views
  WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
),
counts AS (SELECT pageview_url, next_url, is_exit, COUNT(*) AS views FROM steps GROUP BY 1, 2, 3),
totals AS (SELECT *, (SUM(views) OVER (PARTITION BY pageview_url))::BIGINT AS total FROM counts)
SELECT pageview_url, next_url, is_exit, views, ((20000 * views + total) // (2 * total)) / 100.0::DOUBLE AS share_percent
FROM totals
