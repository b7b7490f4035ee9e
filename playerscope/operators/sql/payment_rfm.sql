SELECT player_id, frequency, spend, last_payment_date, recency_days, gender, age, income, player_type, fall_bonus,
       registration_date, tenure_days, tenure_years
FROM payment_base
