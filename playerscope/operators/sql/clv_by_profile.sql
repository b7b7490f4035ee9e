SELECT b.age, s.gender_label, s.player_type_label, s.income_label, count(*) AS players, avg(v.clv) AS mean_clv
FROM payment_base b JOIN payment_segments s USING (player_id) JOIN player_value_full v USING (player_id)
WHERE b.age IS NOT NULL AND s.gender_label IS NOT NULL AND s.player_type_label IS NOT NULL AND s.income_label IS NOT NULL
GROUP BY ALL
