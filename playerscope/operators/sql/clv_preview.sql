SELECT b.player_id, b.frequency, b.spend, b.recency_days, v.clv
FROM payment_base b JOIN player_value_full v USING (player_id) ORDER BY b.player_id LIMIT 5
