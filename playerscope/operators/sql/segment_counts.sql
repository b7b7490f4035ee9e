, stacked AS (
  SELECT 'session' AS base, d.dimension, d.value FROM session_segments,
    LATERAL (VALUES ('frequency_segment', frequency_segment), ('recency_segment', recency_segment),
                    ('seniority_segment', seniority_segment)) d(dimension, value)
  UNION ALL
  SELECT 'payment', d.dimension, d.value FROM payment_segments,
    LATERAL (VALUES ('frequency_segment', frequency_segment), ('recency_segment', recency_segment),
                    ('seniority_segment', seniority_segment), ('frequency', CAST(frequency AS VARCHAR))) d(dimension, value))
SELECT base, dimension, value, count(*) AS players FROM stacked WHERE value IS NOT NULL GROUP BY ALL
