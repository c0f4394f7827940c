-- Visitors of each first month who have a session in each later month.
WITH firsts AS (SELECT user_id, MIN(created_at) AS first_at FROM website_sessions GROUP BY 1),
sizes AS (SELECT strftime(first_at, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_visitors FROM firsts GROUP BY 1),
active AS (
  SELECT strftime(first_at, '%Y-%m') AS cohort_month,
    date_diff('month', first_at, created_at)::INT AS months_since,
    COUNT(DISTINCT user_id) AS active_visitors
  FROM website_sessions JOIN firsts USING (user_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_visitors, active_visitors,
  ((20000 * active_visitors + cohort_visitors) // (2 * cohort_visitors)) / 100.0::DOUBLE AS retention_percent
FROM active JOIN sizes USING (cohort_month)
