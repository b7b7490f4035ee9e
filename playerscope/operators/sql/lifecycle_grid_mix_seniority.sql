, both_bases AS (
  SELECT 'session' AS base, frequency_segment, recency_segment, seniority_segment FROM session_segments
  UNION ALL SELECT 'payment', frequency_segment, recency_segment, seniority_segment FROM payment_segments),
grid AS (
  SELECT base, frequency_segment, recency_segment, seniority_segment, count(*) AS players FROM both_bases
  WHERE frequency_segment IS NOT NULL AND recency_segment IS NOT NULL AND seniority_segment IS NOT NULL GROUP BY ALL)
SELECT *, sum(players) OVER (PARTITION BY base, frequency_segment, recency_segment) AS cell_players,
       round_even(100.0 * players / sum(players) OVER (PARTITION BY base, frequency_segment, recency_segment) * 100, 0) / 100 AS share_pct
FROM grid
