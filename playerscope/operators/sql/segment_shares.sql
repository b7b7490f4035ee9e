, stacked AS (
  SELECT 'session' AS base, d.dimension, d.value FROM session_segments,
    LATERAL (VALUES ('frequency_segment', frequency_segment), ('recency_segment', recency_segment),
                    ('gender_label', gender_label), ('age_segment', age_segment), ('income_label', income_label),
                    ('seniority_segment', seniority_segment), ('duration_band', duration_band)) d(dimension, value)
  UNION ALL
  SELECT 'payment', d.dimension, d.value FROM payment_segments,
    LATERAL (VALUES ('frequency', CAST(frequency AS VARCHAR)), ('recency_segment', recency_segment),
                    ('age_segment', age_segment), ('gender_label', gender_label), ('seniority_segment', seniority_segment),
                    ('spend_band', spend_band), ('income_label', income_label)) d(dimension, value)),
counts AS (SELECT base, dimension, value, count(*) AS players FROM stacked WHERE value IS NOT NULL GROUP BY ALL)
SELECT base, dimension, value, players,
       round_even(100.0 * players / sum(players) OVER (PARTITION BY base, dimension) * 100, 0) / 100 AS share_pct
FROM counts
