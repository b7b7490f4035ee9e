, stacked AS (
  SELECT churn, 'frequency_segment' AS dimension, frequency_segment AS value FROM churn_base JOIN payment_segments USING (player_id)
  UNION ALL SELECT churn, 'recency_segment', recency_segment FROM churn_base JOIN payment_segments USING (player_id)
  UNION ALL SELECT churn, 'seniority_segment', seniority_segment FROM churn_base JOIN payment_segments USING (player_id)
  UNION ALL SELECT churn, 'age_segment', age_segment FROM churn_base JOIN payment_segments USING (player_id)
  UNION ALL SELECT churn, 'spend_band', spend_band FROM churn_base JOIN payment_segments USING (player_id)
  UNION ALL SELECT churn, 'gender_label', gender_label FROM churn_base JOIN payment_segments USING (player_id)
  UNION ALL SELECT churn, 'player_type_label', player_type_label FROM churn_base JOIN payment_segments USING (player_id)
  UNION ALL SELECT churn, 'income_label', income_label FROM churn_base JOIN payment_segments USING (player_id))
SELECT dimension, value, count(*) AS payers, sum(churn) AS churners,
       round_even(100.0 * sum(churn) / count(*) * 100, 0) / 100 AS churn_pct
FROM stacked WHERE value IS NOT NULL GROUP BY ALL
