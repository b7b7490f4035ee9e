SELECT frequency_segment, recency_segment, count(*) AS payers, sum(churn) AS churners,
       round_even(100.0 * sum(churn) / count(*) * 100, 0) / 100 AS churn_pct
FROM churn_base JOIN payment_segments USING (player_id)
WHERE frequency_segment IS NOT NULL AND recency_segment IS NOT NULL GROUP BY ALL
