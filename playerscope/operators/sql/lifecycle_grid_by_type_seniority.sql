, both_bases AS (
  SELECT 'session' AS base, frequency_segment, recency_segment, player_type_label, seniority_segment FROM session_segments
  UNION ALL SELECT 'payment', frequency_segment, recency_segment, player_type_label, seniority_segment FROM payment_segments)
SELECT base, frequency_segment, recency_segment, player_type_label, seniority_segment, count(*) AS players
FROM both_bases
WHERE frequency_segment IS NOT NULL AND recency_segment IS NOT NULL AND player_type_label IS NOT NULL
  AND seniority_segment IS NOT NULL
GROUP BY ALL
