-- Average sessions per day by hour of day and weekday, sessions started in [2012-09-15, 2012-11-15).
WITH days AS (
  SELECT isodow(d) AS dow, COUNT(*) AS n
  FROM range(DATE '2012-09-15', DATE '2012-11-15', INTERVAL 1 DAY) t(d)
  GROUP BY isodow(d)
),
counts AS (
  SELECT hour(created_at) AS hr, isodow(created_at) AS dow, COUNT(*) AS sessions
  FROM website_sessions
  WHERE created_at >= TIMESTAMP '2012-09-15 00:00:00' AND created_at < TIMESTAMP '2012-11-15 00:00:00'
  GROUP BY hour(created_at), isodow(created_at)
),
cells AS (
  SELECT c.hr, c.dow, CAST((2 * CAST(c.sessions AS HUGEINT) * 10 + d.n) // (2 * d.n) AS DOUBLE) / 10 AS avg_sessions
  FROM counts c JOIN days d ON d.dow = c.dow
),
hours AS (SELECT DISTINCT hr FROM counts)
SELECT h.hr,
  COALESCE(MAX(avg_sessions) FILTER (WHERE dow = 1), 0.0) AS mon,
  COALESCE(MAX(avg_sessions) FILTER (WHERE dow = 2), 0.0) AS tue,
  COALESCE(MAX(avg_sessions) FILTER (WHERE dow = 3), 0.0) AS wed,
  COALESCE(MAX(avg_sessions) FILTER (WHERE dow = 4), 0.0) AS thu,
  COALESCE(MAX(avg_sessions) FILTER (WHERE dow = 5), 0.0) AS fri,
  COALESCE(MAX(avg_sessions) FILTER (WHERE dow = 6), 0.0) AS sat,
  COALESCE(MAX(avg_sessions) FILTER (WHERE dow = 7), 0.0) AS sun
FROM hours h LEFT JOIN cells c ON c.hr = h.hr
GROUP BY h.hr
