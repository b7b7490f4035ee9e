SELECT count(*) AS payers, count(a.registration_date) AS registered, sum(c.churn) AS churners,
       round_even(100.0 * sum(c.churn) / nullif(count(a.registration_date), 0) * 100, 0) / 100 AS churn_pct
FROM churn_base c LEFT JOIN attrs a USING (player_id)
