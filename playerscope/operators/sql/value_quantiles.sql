SELECT 'duration' AS measure, count(total_duration) AS n, quantile_cont(total_duration, 0.33) AS q33,
       quantile_cont(total_duration, 0.66) AS q66 FROM session_base
UNION ALL
SELECT 'spend', count(spend), quantile_cont(CAST(spend AS DOUBLE), 0.33), quantile_cont(CAST(spend AS DOUBLE), 0.66)
FROM payment_base
