, valued AS (
  SELECT v.player_id, v.annual_revenue * 91 / 365 AS forecast, CAST(c.outcome_spend AS DOUBLE) AS actual,
         row_number() OVER (ORDER BY CAST(CAST(c.spend AS DECIMAL(18, 2)) * 100 AS HUGEINT) * 1000000000000
                                     // (c.recency_days + 1) DESC, v.player_id) - 1 AS position,
         count(*) OVER () AS n
  FROM player_value_full v JOIN churn_base c USING (player_id) WHERE v.clv IS NOT NULL),
placed AS (
  SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(10 * position / (n - 1))) END AS decile FROM valued)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS payers, count(*) FILTER (actual > 0) AS returned,
       avg(forecast) AS mean_forecast, avg(actual) AS mean_actual
FROM placed GROUP BY decile
