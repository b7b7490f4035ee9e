SELECT player_id, frequency_segment, recency_segment, seniority_segment, age_segment, duration_band, gender_label,
       player_type_label, income_label FROM session_segments
