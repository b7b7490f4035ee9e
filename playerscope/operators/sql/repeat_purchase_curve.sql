, bought AS (
  SELECT player_id, payment_date, amount,
         row_number() OVER (PARTITION BY player_id ORDER BY payment_date) AS nth,
         min(payment_date) OVER (PARTITION BY player_id) AS first_day
  FROM (SELECT * FROM sp UNION SELECT * FROM fp)
  WHERE amount > 0 AND payment_date <= DATE '2022-11-30'),
lasting AS (
  SELECT b.player_id, coalesce(max(payment_date - first_day) FILTER (nth = 2), DATE '2022-11-30' - any_value(first_day)) AS day,
         count(*) FILTER (nth = 2) AS repeated, CAST(min(amount) FILTER (payment_date = first_day) AS VARCHAR) AS first_price
  FROM bought b GROUP BY b.player_id),
typed AS (
  SELECT l.*, CASE player_type WHEN 0 THEN 'Walker' WHEN 1 THEN 'Misc' WHEN 2 THEN 'Social' WHEN 3 THEN 'Catcher' END AS label
  FROM lasting l LEFT JOIN pl USING (player_id)),
grouped AS (
  SELECT 'all' AS dimension, 'all' AS value, day, repeated FROM typed
  UNION ALL SELECT 'player_type_label', label, day, repeated FROM typed WHERE label IS NOT NULL
  UNION ALL SELECT 'first_price', first_price, day, repeated FROM typed),
waits AS (
  SELECT g.dimension, g.value, g.day, sum(g.repeated) AS repeats FROM grouped g GROUP BY ALL HAVING sum(g.repeated) > 0),
risk AS (
  SELECT w.*, (SELECT count(*) FROM grouped g WHERE g.dimension = w.dimension AND g.value = w.value AND g.day >= w.day) AS at_risk
  FROM waits w)
SELECT dimension, value, day, at_risk, repeats,
       100 * (1 - product(1 - repeats / at_risk) OVER (PARTITION BY dimension, value ORDER BY day)) AS repeat_pct
FROM risk
