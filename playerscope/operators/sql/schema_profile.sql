SELECT source, column_name, CAST(position AS INTEGER) AS position, data_type, non_null, row_count FROM (
  SELECT 'players' AS source, 'player_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(player_id) AS non_null, count(*) AS row_count FROM players
  UNION ALL SELECT 'players' AS source, 'registration_date' AS column_name, 2 AS position, 'date' AS data_type, count(registration_date) AS non_null, count(*) AS row_count FROM players
  UNION ALL SELECT 'players' AS source, 'gender' AS column_name, 3 AS position, 'int' AS data_type, count(gender) AS non_null, count(*) AS row_count FROM players
  UNION ALL SELECT 'players' AS source, 'age' AS column_name, 4 AS position, 'int' AS data_type, count(age) AS non_null, count(*) AS row_count FROM players
  UNION ALL SELECT 'players' AS source, 'income' AS column_name, 5 AS position, 'int' AS data_type, count(income) AS non_null, count(*) AS row_count FROM players
  UNION ALL SELECT 'players' AS source, 'player_type' AS column_name, 6 AS position, 'int' AS data_type, count(player_type) AS non_null, count(*) AS row_count FROM players
  UNION ALL SELECT 'players' AS source, 'fall_bonus' AS column_name, 7 AS position, 'int' AS data_type, count(fall_bonus) AS non_null, count(*) AS row_count FROM players
  UNION ALL SELECT 'summer_sessions' AS source, 'session_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(session_id) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'player_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(player_id) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'session_date' AS column_name, 3 AS position, 'date' AS data_type, count(session_date) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'duration' AS column_name, 4 AS position, 'bigint' AS data_type, count(duration) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'stops' AS column_name, 5 AS position, 'bigint' AS data_type, count(stops) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'gyms' AS column_name, 6 AS position, 'bigint' AS data_type, count(gyms) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'raids' AS column_name, 7 AS position, 'bigint' AS data_type, count(raids) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'social' AS column_name, 8 AS position, 'bigint' AS data_type, count(social) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'catches' AS column_name, 9 AS position, 'bigint' AS data_type, count(catches) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'distance' AS column_name, 10 AS position, 'double' AS data_type, count(*) FILTER (distance IS NOT NULL AND NOT isnan(distance)) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'experience' AS column_name, 11 AS position, 'bigint' AS data_type, count(experience) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'summer_sessions' AS source, 'received_at' AS column_name, 12 AS position, 'timestamp_ntz' AS data_type, count(received_at) AS non_null, count(*) AS row_count FROM summer_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'session_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(session_id) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'player_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(player_id) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'session_date' AS column_name, 3 AS position, 'date' AS data_type, count(session_date) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'duration' AS column_name, 4 AS position, 'bigint' AS data_type, count(duration) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'stops' AS column_name, 5 AS position, 'bigint' AS data_type, count(stops) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'gyms' AS column_name, 6 AS position, 'bigint' AS data_type, count(gyms) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'raids' AS column_name, 7 AS position, 'bigint' AS data_type, count(raids) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'social' AS column_name, 8 AS position, 'bigint' AS data_type, count(social) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'catches' AS column_name, 9 AS position, 'bigint' AS data_type, count(catches) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'distance' AS column_name, 10 AS position, 'double' AS data_type, count(*) FILTER (distance IS NOT NULL AND NOT isnan(distance)) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'experience' AS column_name, 11 AS position, 'bigint' AS data_type, count(experience) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'fall_sessions' AS source, 'received_at' AS column_name, 12 AS position, 'timestamp_ntz' AS data_type, count(received_at) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'summer_payments' AS source, 'transaction_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(transaction_id) AS non_null, count(*) AS row_count FROM summer_payments
  UNION ALL SELECT 'summer_payments' AS source, 'player_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(player_id) AS non_null, count(*) AS row_count FROM summer_payments
  UNION ALL SELECT 'summer_payments' AS source, 'payment_date' AS column_name, 3 AS position, 'date' AS data_type, count(payment_date) AS non_null, count(*) AS row_count FROM summer_payments
  UNION ALL SELECT 'summer_payments' AS source, 'amount' AS column_name, 4 AS position, 'decimal(18,2)' AS data_type, count(amount) AS non_null, count(*) AS row_count FROM summer_payments
  UNION ALL SELECT 'summer_payments' AS source, 'received_at' AS column_name, 5 AS position, 'timestamp_ntz' AS data_type, count(received_at) AS non_null, count(*) AS row_count FROM summer_payments
  UNION ALL SELECT 'fall_payments' AS source, 'transaction_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(transaction_id) AS non_null, count(*) AS row_count FROM fall_payments
  UNION ALL SELECT 'fall_payments' AS source, 'player_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(player_id) AS non_null, count(*) AS row_count FROM fall_payments
  UNION ALL SELECT 'fall_payments' AS source, 'payment_date' AS column_name, 3 AS position, 'date' AS data_type, count(payment_date) AS non_null, count(*) AS row_count FROM fall_payments
  UNION ALL SELECT 'fall_payments' AS source, 'amount' AS column_name, 4 AS position, 'decimal(18,2)' AS data_type, count(amount) AS non_null, count(*) AS row_count FROM fall_payments
  UNION ALL SELECT 'fall_payments' AS source, 'received_at' AS column_name, 5 AS position, 'timestamp_ntz' AS data_type, count(received_at) AS non_null, count(*) AS row_count FROM fall_payments)
