, long AS (
  UNPIVOT (SELECT churn, CAST(session_frequency AS DOUBLE) AS session_frequency, CAST(session_duration AS DOUBLE) AS session_duration,
                  CAST(session_recency AS DOUBLE) AS session_recency, CAST(stops AS DOUBLE) AS stops, CAST(gyms AS DOUBLE) AS gyms,
                  CAST(raids AS DOUBLE) AS raids, CAST(social AS DOUBLE) AS social, CAST(catches AS DOUBLE) AS catches,
                  distance, CAST(experience AS DOUBLE) AS experience, CAST(fall_bonus AS DOUBLE) AS fall_bonus,
                  CAST(gender AS DOUBLE) AS gender, CAST(age AS DOUBLE) AS age, CAST(income AS DOUBLE) AS income,
                  CAST(player_type AS DOUBLE) AS player_type, CAST(payment_frequency AS DOUBLE) AS payment_frequency,
                  spend, CAST(payment_recency AS DOUBLE) AS payment_recency, CAST(tenure_days AS DOUBLE) AS tenure_days
           FROM churn_features)
  ON COLUMNS(* EXCLUDE (churn)) INTO NAME feature VALUE x)
SELECT feature, avg(x) AS overall_mean, avg(x) FILTER (churn = 1) AS churner_mean,
       avg(x) FILTER (churn = 0) AS retained_mean
FROM long GROUP BY feature
