-- All-time share of each traffic source's sessions from mobile devices.
SELECT utm_source, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE device_type = 'mobile') AS mobile,
  CAST((2 * CAST(COUNT(*) FILTER (WHERE device_type = 'mobile') AS HUGEINT) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS mobile_share
FROM website_sessions GROUP BY utm_source
