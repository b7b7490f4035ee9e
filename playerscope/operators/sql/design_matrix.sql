SELECT player_id, CAST(session_frequency AS DOUBLE) AS session_frequency, CAST(session_duration AS DOUBLE) AS session_duration,
       CAST(session_recency AS DOUBLE) AS session_recency, CAST(stops AS DOUBLE) AS stops, CAST(gyms AS DOUBLE) AS gyms,
       CAST(raids AS DOUBLE) AS raids, CAST(social AS DOUBLE) AS social, CAST(catches AS DOUBLE) AS catches, distance,
       CAST(experience AS DOUBLE) AS experience, CAST(fall_bonus AS DOUBLE) AS fall_bonus, CAST(gender AS DOUBLE) AS gender,
       CAST(age AS DOUBLE) AS age, CAST(payment_frequency AS DOUBLE) AS payment_frequency, spend,
       CAST(payment_recency AS DOUBLE) AS payment_recency, CAST(tenure_days AS DOUBLE) AS tenure_days,
       CAST(income = 1 AS DOUBLE) AS income_1, CAST(income = 2 AS DOUBLE) AS income_2,
       CAST(player_type = 1 AS DOUBLE) AS player_type_1, CAST(player_type = 2 AS DOUBLE) AS player_type_2,
       CAST(player_type = 3 AS DOUBLE) AS player_type_3, churn
FROM churn_features
