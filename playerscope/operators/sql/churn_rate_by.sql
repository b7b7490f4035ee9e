SELECT 'fall_bonus' AS dimension, CAST(fall_bonus AS VARCHAR) AS value, count(*) AS players, sum(churn) AS churners,
       100.0 * sum(churn) / count(*) AS churn_pct FROM churn_features GROUP BY ALL
UNION ALL
SELECT 'player_type', CAST(player_type AS VARCHAR), count(*), sum(churn), 100.0 * sum(churn) / count(*)
FROM churn_features GROUP BY ALL
