-- Sessions per day against the same weekday of the four weeks before and after.
WITH days AS (
  SELECT d::DATE AS day, (SELECT COUNT(*) FROM website_sessions WHERE created_at::DATE = d::DATE) AS sessions
  FROM (SELECT UNNEST(GENERATE_SERIES(MIN(created_at)::DATE, MAX(created_at)::DATE, INTERVAL 1 DAY)) AS d FROM website_sessions)
),
near AS (
  SELECT a.day, ANY_VALUE(a.sessions) AS sessions, MEDIAN(b.sessions) AS expected
  FROM days a LEFT JOIN days b ON ABS(a.day - b.day) IN (7, 14, 21, 28) GROUP BY 1
),
apart AS (SELECT *, (sessions - expected) / SQRT(GREATEST(expected, 1)) AS deviation FROM near),
spread AS (SELECT GREATEST(1.4826 * MEDIAN(ABS(deviation)), 1) AS spread FROM apart)
SELECT day, sessions, expected, deviation / spread AS score, CASE WHEN score > 3.5 THEN 'peak' WHEN score < -3.5 THEN 'drop' END AS anomaly
FROM apart, spread
