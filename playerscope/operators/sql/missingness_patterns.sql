, patterns AS (
  SELECT 'players' AS source, concat_ws(',', CASE WHEN (player_id IS NULL) THEN 'player_id' END, CASE WHEN (registration_date IS NULL) THEN 'registration_date' END, CASE WHEN (gender IS NULL) THEN 'gender' END, CASE WHEN (age IS NULL) THEN 'age' END, CASE WHEN (income IS NULL) THEN 'income' END, CASE WHEN (player_type IS NULL) THEN 'player_type' END, CASE WHEN (fall_bonus IS NULL) THEN 'fall_bonus' END) AS missing_columns, CAST(7 - (CAST((player_id IS NULL) AS INTEGER) + CAST((registration_date IS NULL) AS INTEGER) + CAST((gender IS NULL) AS INTEGER) + CAST((age IS NULL) AS INTEGER) + CAST((income IS NULL) AS INTEGER) + CAST((player_type IS NULL) AS INTEGER) + CAST((fall_bonus IS NULL) AS INTEGER)) AS INTEGER) AS filled_columns FROM players
  UNION ALL SELECT 'summer_sessions' AS source, concat_ws(',', CASE WHEN (session_id IS NULL) THEN 'session_id' END, CASE WHEN (player_id IS NULL) THEN 'player_id' END, CASE WHEN (session_date IS NULL) THEN 'session_date' END, CASE WHEN (duration IS NULL) THEN 'duration' END, CASE WHEN (stops IS NULL) THEN 'stops' END, CASE WHEN (gyms IS NULL) THEN 'gyms' END, CASE WHEN (raids IS NULL) THEN 'raids' END, CASE WHEN (social IS NULL) THEN 'social' END, CASE WHEN (catches IS NULL) THEN 'catches' END, CASE WHEN (distance IS NULL OR isnan(distance)) THEN 'distance' END, CASE WHEN (experience IS NULL) THEN 'experience' END, CASE WHEN (received_at IS NULL) THEN 'received_at' END) AS missing_columns, CAST(12 - (CAST((session_id IS NULL) AS INTEGER) + CAST((player_id IS NULL) AS INTEGER) + CAST((session_date IS NULL) AS INTEGER) + CAST((duration IS NULL) AS INTEGER) + CAST((stops IS NULL) AS INTEGER) + CAST((gyms IS NULL) AS INTEGER) + CAST((raids IS NULL) AS INTEGER) + CAST((social IS NULL) AS INTEGER) + CAST((catches IS NULL) AS INTEGER) + CAST((distance IS NULL OR isnan(distance)) AS INTEGER) + CAST((experience IS NULL) AS INTEGER) + CAST((received_at IS NULL) AS INTEGER)) AS INTEGER) AS filled_columns FROM summer_sessions
  UNION ALL SELECT 'fall_sessions' AS source, concat_ws(',', CASE WHEN (session_id IS NULL) THEN 'session_id' END, CASE WHEN (player_id IS NULL) THEN 'player_id' END, CASE WHEN (session_date IS NULL) THEN 'session_date' END, CASE WHEN (duration IS NULL) THEN 'duration' END, CASE WHEN (stops IS NULL) THEN 'stops' END, CASE WHEN (gyms IS NULL) THEN 'gyms' END, CASE WHEN (raids IS NULL) THEN 'raids' END, CASE WHEN (social IS NULL) THEN 'social' END, CASE WHEN (catches IS NULL) THEN 'catches' END, CASE WHEN (distance IS NULL OR isnan(distance)) THEN 'distance' END, CASE WHEN (experience IS NULL) THEN 'experience' END, CASE WHEN (received_at IS NULL) THEN 'received_at' END) AS missing_columns, CAST(12 - (CAST((session_id IS NULL) AS INTEGER) + CAST((player_id IS NULL) AS INTEGER) + CAST((session_date IS NULL) AS INTEGER) + CAST((duration IS NULL) AS INTEGER) + CAST((stops IS NULL) AS INTEGER) + CAST((gyms IS NULL) AS INTEGER) + CAST((raids IS NULL) AS INTEGER) + CAST((social IS NULL) AS INTEGER) + CAST((catches IS NULL) AS INTEGER) + CAST((distance IS NULL OR isnan(distance)) AS INTEGER) + CAST((experience IS NULL) AS INTEGER) + CAST((received_at IS NULL) AS INTEGER)) AS INTEGER) AS filled_columns FROM fall_sessions
  UNION ALL SELECT 'summer_payments' AS source, concat_ws(',', CASE WHEN (transaction_id IS NULL) THEN 'transaction_id' END, CASE WHEN (player_id IS NULL) THEN 'player_id' END, CASE WHEN (payment_date IS NULL) THEN 'payment_date' END, CASE WHEN (amount IS NULL) THEN 'amount' END, CASE WHEN (received_at IS NULL) THEN 'received_at' END) AS missing_columns, CAST(5 - (CAST((transaction_id IS NULL) AS INTEGER) + CAST((player_id IS NULL) AS INTEGER) + CAST((payment_date IS NULL) AS INTEGER) + CAST((amount IS NULL) AS INTEGER) + CAST((received_at IS NULL) AS INTEGER)) AS INTEGER) AS filled_columns FROM summer_payments
  UNION ALL SELECT 'fall_payments' AS source, concat_ws(',', CASE WHEN (transaction_id IS NULL) THEN 'transaction_id' END, CASE WHEN (player_id IS NULL) THEN 'player_id' END, CASE WHEN (payment_date IS NULL) THEN 'payment_date' END, CASE WHEN (amount IS NULL) THEN 'amount' END, CASE WHEN (received_at IS NULL) THEN 'received_at' END) AS missing_columns, CAST(5 - (CAST((transaction_id IS NULL) AS INTEGER) + CAST((player_id IS NULL) AS INTEGER) + CAST((payment_date IS NULL) AS INTEGER) + CAST((amount IS NULL) AS INTEGER) + CAST((received_at IS NULL) AS INTEGER)) AS INTEGER) AS filled_columns FROM fall_payments
  UNION ALL SELECT 'session_base' AS source, concat_ws(',', CASE WHEN (player_id IS NULL) THEN 'player_id' END, CASE WHEN (frequency IS NULL) THEN 'frequency' END, CASE WHEN (total_duration IS NULL) THEN 'total_duration' END, CASE WHEN (last_session_date IS NULL) THEN 'last_session_date' END, CASE WHEN (recency_days IS NULL) THEN 'recency_days' END, CASE WHEN (stops IS NULL) THEN 'stops' END, CASE WHEN (gyms IS NULL) THEN 'gyms' END, CASE WHEN (raids IS NULL) THEN 'raids' END, CASE WHEN (social IS NULL) THEN 'social' END, CASE WHEN (catches IS NULL) THEN 'catches' END, CASE WHEN (distance IS NULL OR isnan(distance)) THEN 'distance' END, CASE WHEN (experience IS NULL) THEN 'experience' END, CASE WHEN (gender IS NULL) THEN 'gender' END, CASE WHEN (age IS NULL) THEN 'age' END, CASE WHEN (income IS NULL) THEN 'income' END, CASE WHEN (player_type IS NULL) THEN 'player_type' END, CASE WHEN (fall_bonus IS NULL) THEN 'fall_bonus' END, CASE WHEN (registration_date IS NULL) THEN 'registration_date' END, CASE WHEN (tenure_days IS NULL) THEN 'tenure_days' END, CASE WHEN (tenure_years IS NULL OR isnan(tenure_years)) THEN 'tenure_years' END) AS missing_columns, CAST(20 - (CAST((player_id IS NULL) AS INTEGER) + CAST((frequency IS NULL) AS INTEGER) + CAST((total_duration IS NULL) AS INTEGER) + CAST((last_session_date IS NULL) AS INTEGER) + CAST((recency_days IS NULL) AS INTEGER) + CAST((stops IS NULL) AS INTEGER) + CAST((gyms IS NULL) AS INTEGER) + CAST((raids IS NULL) AS INTEGER) + CAST((social IS NULL) AS INTEGER) + CAST((catches IS NULL) AS INTEGER) + CAST((distance IS NULL OR isnan(distance)) AS INTEGER) + CAST((experience IS NULL) AS INTEGER) + CAST((gender IS NULL) AS INTEGER) + CAST((age IS NULL) AS INTEGER) + CAST((income IS NULL) AS INTEGER) + CAST((player_type IS NULL) AS INTEGER) + CAST((fall_bonus IS NULL) AS INTEGER) + CAST((registration_date IS NULL) AS INTEGER) + CAST((tenure_days IS NULL) AS INTEGER) + CAST((tenure_years IS NULL OR isnan(tenure_years)) AS INTEGER)) AS INTEGER) AS filled_columns FROM session_base
  UNION ALL SELECT 'payment_base' AS source, concat_ws(',', CASE WHEN (player_id IS NULL) THEN 'player_id' END, CASE WHEN (frequency IS NULL) THEN 'frequency' END, CASE WHEN (spend IS NULL) THEN 'spend' END, CASE WHEN (last_payment_date IS NULL) THEN 'last_payment_date' END, CASE WHEN (recency_days IS NULL) THEN 'recency_days' END, CASE WHEN (gender IS NULL) THEN 'gender' END, CASE WHEN (age IS NULL) THEN 'age' END, CASE WHEN (income IS NULL) THEN 'income' END, CASE WHEN (player_type IS NULL) THEN 'player_type' END, CASE WHEN (fall_bonus IS NULL) THEN 'fall_bonus' END, CASE WHEN (registration_date IS NULL) THEN 'registration_date' END, CASE WHEN (tenure_days IS NULL) THEN 'tenure_days' END, CASE WHEN (tenure_years IS NULL OR isnan(tenure_years)) THEN 'tenure_years' END) AS missing_columns, CAST(13 - (CAST((player_id IS NULL) AS INTEGER) + CAST((frequency IS NULL) AS INTEGER) + CAST((spend IS NULL) AS INTEGER) + CAST((last_payment_date IS NULL) AS INTEGER) + CAST((recency_days IS NULL) AS INTEGER) + CAST((gender IS NULL) AS INTEGER) + CAST((age IS NULL) AS INTEGER) + CAST((income IS NULL) AS INTEGER) + CAST((player_type IS NULL) AS INTEGER) + CAST((fall_bonus IS NULL) AS INTEGER) + CAST((registration_date IS NULL) AS INTEGER) + CAST((tenure_days IS NULL) AS INTEGER) + CAST((tenure_years IS NULL OR isnan(tenure_years)) AS INTEGER)) AS INTEGER) AS filled_columns FROM payment_base)
SELECT source, missing_columns, filled_columns, count(*) AS rows FROM patterns GROUP BY ALL
