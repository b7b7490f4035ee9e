SELECT player_id, frequency, total_duration, last_session_date, recency_days, stops, gyms, raids, social, catches,
       distance, experience, gender, age, income, player_type, fall_bonus, registration_date, tenure_days, tenure_years
FROM session_base
