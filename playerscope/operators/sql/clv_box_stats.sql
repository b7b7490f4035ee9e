, vals AS (
  SELECT d.dimension, d.value, v.clv FROM payment_segments s JOIN player_value_full v USING (player_id),
    LATERAL (VALUES ('player_type_label', s.player_type_label), ('income_label', s.income_label),
                    ('gender_label', s.gender_label), ('age_segment', s.age_segment)) d(dimension, value)
  WHERE v.clv IS NOT NULL AND NOT isnan(v.clv) AND d.value IS NOT NULL),
q AS (
  SELECT dimension, value, count(*) AS n, quantile_cont(clv, 0.25) AS q1, quantile_cont(clv, 0.5) AS median,
         quantile_cont(clv, 0.75) AS q3 FROM vals GROUP BY ALL)
SELECT q.dimension, q.value, q.n, q.q1, q.median, q.q3,
       min(v.clv) FILTER (v.clv >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.clv) FILTER (v.clv <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (v.clv < q.q1 - 1.5 * (q.q3 - q.q1) OR v.clv > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN vals v USING (dimension, value)
GROUP BY q.dimension, q.value, q.n, q.q1, q.median, q.q3
