, cells AS (
  SELECT count(*) FILTER (churn = 1 AND fall_bonus = 0) AS a, count(*) FILTER (churn = 0 AND fall_bonus = 0) AS b,
         count(*) FILTER (churn = 1 AND fall_bonus = 1) AS c, count(*) FILTER (churn = 0 AND fall_bonus = 1) AS d
  FROM churn_features),
terms AS (
  SELECT 'intercept' AS term, ln(a / b) AS coef, sqrt(1.0 / a + 1.0 / b) AS std_error FROM cells
  UNION ALL
  SELECT 'fall_bonus', ln(c / d) - ln(a / b), sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d) FROM cells)
SELECT term, coef, std_error, coef / std_error AS z FROM terms
