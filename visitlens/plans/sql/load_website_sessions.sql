-- Clean sessions: exact repeats once, ids with NULL key or time or several versions dropped.
WITH distinct_rows AS (
  SELECT DISTINCT * FROM website_sessions
  WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT * FROM distinct_rows
QUALIFY COUNT(*) OVER (PARTITION BY website_session_id) = 1
