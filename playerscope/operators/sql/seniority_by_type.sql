, both_bases AS (
  SELECT 'session' AS base, seniority_segment, player_type_label FROM session_segments
  UNION ALL SELECT 'payment', seniority_segment, player_type_label FROM payment_segments)
SELECT base, seniority_segment, player_type_label, count(*) AS players FROM both_bases
WHERE seniority_segment IS NOT NULL AND player_type_label IS NOT NULL GROUP BY ALL
