-- All-time sessions per Sunday-start week, in total and per device type.
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date, COUNT(*) AS total_sessions,
  COUNT(*) FILTER (WHERE device_type = 'desktop') AS desktop,
  COUNT(*) FILTER (WHERE device_type = 'mobile') AS mobile
FROM website_sessions
GROUP BY CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER)
