SELECT frequency_segment, recency_segment, player_type_label, income_label, count(*) AS players
FROM payment_segments
WHERE frequency_segment IS NOT NULL AND recency_segment IS NOT NULL AND player_type_label IS NOT NULL
  AND income_label IS NOT NULL
GROUP BY ALL
