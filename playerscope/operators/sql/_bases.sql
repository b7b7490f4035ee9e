-- Shared CTEs: distinct inputs, both RFM bases, value-band edges and the
-- segmented bases, as of 2022-08-30.
WITH pl AS (SELECT DISTINCT * FROM players),
ss AS (SELECT DISTINCT * FROM summer_sessions),
sp AS (SELECT DISTINCT * FROM summer_payments),
fp AS (SELECT DISTINCT * FROM fall_payments),
attrs AS (
  SELECT player_id, gender, age, income, player_type, fall_bonus, registration_date,
         CAST(DATE '2022-08-30' - registration_date AS INTEGER) AS tenure_days
  FROM pl),
session_rfm AS (
  SELECT s.player_id, count(*) AS frequency, sum(duration) AS total_duration,
         max(session_date) AS last_session_date,
         CAST(DATE '2022-08-30' - max(session_date) AS INTEGER) AS recency_days,
         sum(stops) AS stops, sum(gyms) AS gyms, sum(raids) AS raids, sum(social) AS social,
         sum(catches) AS catches, sum(CASE WHEN isnan(distance) THEN NULL ELSE distance END) AS distance,
         sum(experience) AS experience
  FROM ss s GROUP BY s.player_id),
session_base AS (
  SELECT r.*, a.gender, a.age, a.income, a.player_type, a.fall_bonus, a.registration_date, a.tenure_days,
         a.tenure_days / 360.0 AS tenure_years
  FROM session_rfm r LEFT JOIN attrs a USING (player_id)),
payment_rfm AS (
  SELECT player_id, count(*) AS frequency, sum(amount) AS spend, max(payment_date) AS last_payment_date,
         CAST(DATE '2022-08-30' - max(payment_date) AS INTEGER) AS recency_days
  FROM sp GROUP BY player_id),
payment_base AS (
  SELECT r.*, a.gender, a.age, a.income, a.player_type, a.fall_bonus, a.registration_date, a.tenure_days,
         a.tenure_days / 360.0 AS tenure_years
  FROM payment_rfm r LEFT JOIN attrs a USING (player_id)),
edges AS (
  SELECT (SELECT quantile_cont(total_duration, 0.33) FROM session_base) AS d33,
         (SELECT quantile_cont(total_duration, 0.66) FROM session_base) AS d66,
         (SELECT quantile_cont(CAST(spend AS DOUBLE), 0.33) FROM payment_base) AS s33,
         (SELECT quantile_cont(CAST(spend AS DOUBLE), 0.66) FROM payment_base) AS s66),
session_segments AS (
  SELECT b.player_id, b.frequency,
    CASE WHEN frequency > 0 AND frequency <= 3 THEN '1-3' WHEN frequency > 3 AND frequency <= 7 THEN '4-7'
         WHEN frequency > 7 AND frequency <= 11 THEN '8-11' WHEN frequency > 11 THEN '>11' END AS frequency_segment,
    CASE WHEN recency_days > -0.5 AND recency_days <= 21 THEN '0-21d' WHEN recency_days > 21 AND recency_days <= 42 THEN '22-42d'
         WHEN recency_days > 42 AND recency_days <= 63 THEN '43-63d' WHEN recency_days > 63 AND recency_days <= 84 THEN '64-84d'
         WHEN recency_days > 84 AND recency_days <= 105 THEN '84-105d' WHEN recency_days > 105 THEN '>105d' END AS recency_segment,
    CASE WHEN tenure_years > -0.5 AND tenure_years <= 1 THEN '0-1 years' WHEN tenure_years > 1 AND tenure_years <= 3 THEN '1-3 years'
         WHEN tenure_years > 3 AND tenure_years <= 6 THEN '4-6 years' WHEN tenure_years > 6 THEN '>6 years' END AS seniority_segment,
    CASE WHEN age > 0 AND age <= 18 THEN '0-18yo' WHEN age > 18 AND age <= 25 THEN '19-25yo' WHEN age > 25 AND age <= 32 THEN '26-32yo'
         WHEN age > 32 AND age <= 39 THEN '33-39yo' WHEN age > 39 AND age <= 48 THEN '40-48yo' WHEN age > 48 THEN '>48yo' END AS age_segment,
    CASE WHEN total_duration > 0 AND total_duration <= e.d33 THEN 'Low' WHEN total_duration > e.d33 AND total_duration <= e.d66 THEN 'Medium'
         WHEN total_duration > e.d66 THEN 'High' END AS duration_band,
    CASE gender WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' END AS gender_label,
    CASE player_type WHEN 0 THEN 'Walker' WHEN 1 THEN 'Misc' WHEN 2 THEN 'Social' WHEN 3 THEN 'Catcher' END AS player_type_label,
    CASE income WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' END AS income_label
  FROM session_base b, edges e),
payment_segments AS (
  SELECT b.player_id, b.frequency,
    CASE WHEN frequency > 0 AND frequency <= 1 THEN '1' WHEN frequency > 1 AND frequency <= 2 THEN '2'
         WHEN frequency > 2 AND frequency <= 3 THEN '3' WHEN frequency > 3 THEN '>3' END AS frequency_segment,
    CASE WHEN recency_days > -0.5 AND recency_days <= 21 THEN '0-21d' WHEN recency_days > 21 AND recency_days <= 42 THEN '22-42d'
         WHEN recency_days > 42 AND recency_days <= 63 THEN '43-63d' WHEN recency_days > 63 AND recency_days <= 84 THEN '64-84d'
         WHEN recency_days > 84 AND recency_days <= 105 THEN '84-105d' WHEN recency_days > 105 THEN '>105d' END AS recency_segment,
    CASE WHEN tenure_years >= -0.5 AND tenure_years <= 1 THEN '0-1 years' WHEN tenure_years > 1 AND tenure_years <= 3 THEN '1-3 years'
         WHEN tenure_years > 3 AND tenure_years <= 6 THEN '4-6 years' WHEN tenure_years > 6 THEN '>6 years' END AS seniority_segment,
    CASE WHEN age > 0 AND age <= 18 THEN '0-18yo' WHEN age > 18 AND age <= 25 THEN '19-25yo' WHEN age > 25 AND age <= 32 THEN '26-32yo'
         WHEN age > 32 AND age <= 39 THEN '33-39yo' WHEN age > 39 AND age <= 48 THEN '40-48yo' WHEN age > 48 THEN '>48yo' END AS age_segment,
    CASE WHEN spend > 0 AND spend <= e.s33 THEN 'Low' WHEN spend > e.s33 AND spend <= e.s66 THEN 'Medium'
         WHEN spend > e.s66 THEN 'High' END AS spend_band,
    CASE gender WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' END AS gender_label,
    CASE player_type WHEN 0 THEN 'Walker' WHEN 1 THEN 'Misc' WHEN 2 THEN 'Social' WHEN 3 THEN 'Catcher' END AS player_type_label,
    CASE income WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' END AS income_label
  FROM payment_base b, edges e),
player_value AS (
  SELECT player_id, CAST(spend AS DOUBLE) / frequency AS order_value,
         CASE WHEN recency_days >= 0 THEN frequency / ((recency_days + 1.0) / 365.0) END AS annual_frequency
  FROM payment_base),
player_value_full AS (
  SELECT player_id, order_value, annual_frequency, order_value * annual_frequency AS annual_revenue,
         0.3 * (order_value * annual_frequency) AS margin,
         0.3 * (order_value * annual_frequency) * 1.5302478134110788 - 5.0 AS clv
  FROM player_value),
churn_base AS (
  SELECT p.player_id, p.frequency, p.spend, p.recency_days,
         CAST(coalesce(o.fall_spend, 0) AS DECIMAL(28, 2)) AS outcome_spend,
         CASE WHEN coalesce(o.fall_spend, 0) = 0 THEN 1 ELSE 0 END AS churn
  FROM payment_rfm p LEFT JOIN (SELECT player_id, sum(amount) AS fall_spend FROM fp GROUP BY player_id) o USING (player_id)),
churn_features AS (
  SELECT * FROM (
    SELECT s.player_id, s.frequency AS session_frequency, s.total_duration AS session_duration,
           s.recency_days AS session_recency, s.stops, s.gyms, s.raids, s.social, s.catches, s.distance, s.experience,
           a.fall_bonus, CASE WHEN a.gender IN (0, 1) THEN a.gender END AS gender, a.age,
           CASE WHEN a.income IN (0, 1, 2) THEN a.income END AS income,
           CASE WHEN a.player_type IN (0, 1, 2, 3) THEN a.player_type END AS player_type,
           c.frequency AS payment_frequency, CAST(c.spend AS DOUBLE) AS spend, c.recency_days AS payment_recency,
           a.tenure_days, c.churn
    FROM session_rfm s JOIN churn_base c USING (player_id) JOIN attrs a USING (player_id)) t
  WHERE session_frequency IS NOT NULL AND session_duration IS NOT NULL AND session_recency IS NOT NULL
    AND stops IS NOT NULL AND gyms IS NOT NULL AND raids IS NOT NULL AND social IS NOT NULL AND catches IS NOT NULL
    AND distance IS NOT NULL AND experience IS NOT NULL AND fall_bonus IS NOT NULL AND gender IS NOT NULL
    AND age IS NOT NULL AND income IS NOT NULL AND player_type IS NOT NULL AND payment_frequency IS NOT NULL
    AND spend IS NOT NULL AND payment_recency IS NOT NULL AND tenure_days IS NOT NULL AND churn IS NOT NULL)
