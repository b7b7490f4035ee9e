SELECT b.player_id, b.frequency, b.spend, b.recency_days, s.frequency_segment, s.recency_segment, s.seniority_segment,
       s.age_segment, s.spend_band, v.order_value, v.annual_frequency, v.annual_revenue, v.margin, v.clv
FROM payment_base b JOIN payment_segments s USING (player_id) JOIN player_value_full v USING (player_id)
