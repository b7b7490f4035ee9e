, both_bases AS (
  SELECT 'session' AS base, frequency_segment, recency_segment, gender_label FROM session_segments
  UNION ALL SELECT 'payment', frequency_segment, recency_segment, gender_label FROM payment_segments)
SELECT base, frequency_segment, recency_segment, gender_label, count(*) AS players FROM both_bases
WHERE frequency_segment IS NOT NULL AND recency_segment IS NOT NULL AND gender_label IS NOT NULL GROUP BY ALL
