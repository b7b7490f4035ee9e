, cohort AS (
  SELECT player_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
  FROM pl WHERE registration_date IS NOT NULL),
played AS (
  SELECT DISTINCT player_id, CAST(date_trunc('month', session_date) AS DATE) AS activity_month
  FROM (SELECT player_id, session_date FROM summer_sessions UNION ALL SELECT player_id, session_date FROM fall_sessions)),
paid AS (
  SELECT DISTINCT player_id, CAST(date_trunc('month', payment_date) AS DATE) AS activity_month
  FROM (SELECT player_id, payment_date, amount FROM sp UNION ALL SELECT player_id, payment_date, amount FROM fp)
  WHERE amount > 0),
active AS (SELECT cohort_month, activity_month, count(*) AS n FROM cohort JOIN played USING (player_id) GROUP BY ALL),
payers AS (SELECT cohort_month, activity_month, count(*) AS n FROM cohort JOIN paid USING (player_id) GROUP BY ALL),
size AS (SELECT cohort_month, count(*) AS n FROM cohort GROUP BY ALL)
SELECT a.cohort_month, a.activity_month, s.n AS players, a.n AS active, coalesce(p.n, 0) AS payers,
       100.0 * a.n / s.n AS retention_pct
FROM active a JOIN size s USING (cohort_month) LEFT JOIN payers p USING (cohort_month, activity_month)
WHERE a.activity_month >= a.cohort_month
