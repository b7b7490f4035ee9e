SELECT s.*, a.gender, a.age, a.income, a.player_type, a.fall_bonus, a.registration_date
FROM ss s LEFT JOIN attrs a USING (player_id)
