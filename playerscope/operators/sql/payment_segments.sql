SELECT player_id, frequency_segment, recency_segment, seniority_segment, age_segment, spend_band, gender_label,
       player_type_label, income_label FROM payment_segments
