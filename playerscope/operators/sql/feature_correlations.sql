, long AS (
  UNPIVOT (SELECT player_id, CAST(session_frequency AS DOUBLE) AS session_frequency, CAST(session_duration AS DOUBLE) AS session_duration, CAST(session_recency AS DOUBLE) AS session_recency, CAST(stops AS DOUBLE) AS stops, CAST(gyms AS DOUBLE) AS gyms, CAST(raids AS DOUBLE) AS raids, CAST(social AS DOUBLE) AS social, CAST(catches AS DOUBLE) AS catches, CAST(distance AS DOUBLE) AS distance, CAST(experience AS DOUBLE) AS experience, CAST(fall_bonus AS DOUBLE) AS fall_bonus, CAST(gender AS DOUBLE) AS gender, CAST(age AS DOUBLE) AS age, CAST(income AS DOUBLE) AS income, CAST(player_type AS DOUBLE) AS player_type, CAST(payment_frequency AS DOUBLE) AS payment_frequency, CAST(spend AS DOUBLE) AS spend, CAST(payment_recency AS DOUBLE) AS payment_recency, CAST(tenure_days AS DOUBLE) AS tenure_days, CAST(churn AS DOUBLE) AS churn FROM churn_features) ON COLUMNS(* EXCLUDE (player_id)) INTO NAME feature VALUE x)
SELECT a.feature AS column_a, b.feature AS column_b,
       CASE WHEN stddev_samp(a.x) > 0 AND stddev_samp(b.x) > 0 THEN
            CASE WHEN a.feature = b.feature THEN 1.0 ELSE corr(a.x, b.x) END END AS correlation
FROM long a JOIN long b USING (player_id)
GROUP BY a.feature, b.feature
