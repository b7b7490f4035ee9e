, both_bases AS (
  SELECT 'session' AS base, frequency_segment, recency_segment FROM session_segments
  UNION ALL SELECT 'payment', frequency_segment, recency_segment FROM payment_segments)
SELECT base, frequency_segment, recency_segment,
       CAST(CASE frequency_segment WHEN '>11' THEN 1 WHEN '8-11' THEN 2 WHEN '4-7' THEN 3 WHEN '1-3' THEN 4
            WHEN '>3' THEN 1 WHEN '3' THEN 2 WHEN '2' THEN 3 WHEN '1' THEN 4 END AS INTEGER) AS frequency_rank,
       CAST(CASE recency_segment WHEN '>105d' THEN 1 WHEN '84-105d' THEN 2 WHEN '64-84d' THEN 3 WHEN '43-63d' THEN 4
            WHEN '22-42d' THEN 5 WHEN '0-21d' THEN 6 END AS INTEGER) AS recency_rank,
       count(*) AS players
FROM both_bases WHERE frequency_segment IS NOT NULL AND recency_segment IS NOT NULL GROUP BY ALL
