, alike AS (
  SELECT s.player_type_label, s.recency_segment, s.seniority_segment,
         count(*) FILTER (fall_bonus = 1) AS w, count(*) FILTER (fall_bonus = 0) AS u,
         100.0 * avg(f.churn) FILTER (fall_bonus = 1) AS p, 100.0 * avg(f.churn) FILTER (fall_bonus = 0) AS q,
         avg(CAST(outcome_spend AS DOUBLE)) FILTER (fall_bonus = 1) AS ps,
         avg(CAST(outcome_spend AS DOUBLE)) FILTER (fall_bonus = 0) AS qs
  FROM churn_features f JOIN session_segments s USING (player_id) JOIN churn_base b USING (player_id)
  GROUP BY ALL),
both_levels AS (SELECT * FROM alike UNION ALL SELECT * REPLACE ('all' AS player_type_label) FROM alike),
compared AS (SELECT *, w > 0 AND u > 0 AS ok FROM both_levels)
SELECT player_type_label, sum(w) AS treated, sum(u) AS untreated, coalesce(sum(w) FILTER (ok), 0) AS matched,
       round(sum(w * p) / nullif(sum(w), 0) - sum(u * q) / nullif(sum(u), 0), 6) AS raw_diff,
       round(sum(w * (p - q)) FILTER (ok) / sum(w) FILTER (ok), 6) AS churn_diff,
       round(sqrt(sum(w * w * (p * (100 - p) / w + q * (100 - q) / u)) FILTER (ok)) / sum(w) FILTER (ok), 6) AS std_error,
       round(sum(w * (ps - qs)) FILTER (ok) / sum(w) FILTER (ok), 6) AS spend_diff
FROM compared GROUP BY player_type_label
