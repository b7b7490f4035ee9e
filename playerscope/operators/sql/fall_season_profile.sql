SELECT column_name, CAST(position AS INTEGER) AS position, data_type, non_null, row_count FROM (
  SELECT 'session_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(session_id) AS non_null, count(*) AS row_count FROM fall_sessions
  UNION ALL SELECT 'player_id', 2, 'bigint', count(player_id), count(*) FROM fall_sessions
  UNION ALL SELECT 'session_date', 3, 'date', count(session_date), count(*) FROM fall_sessions
  UNION ALL SELECT 'duration', 4, 'bigint', count(duration), count(*) FROM fall_sessions
  UNION ALL SELECT 'stops', 5, 'bigint', count(stops), count(*) FROM fall_sessions
  UNION ALL SELECT 'gyms', 6, 'bigint', count(gyms), count(*) FROM fall_sessions
  UNION ALL SELECT 'raids', 7, 'bigint', count(raids), count(*) FROM fall_sessions
  UNION ALL SELECT 'social', 8, 'bigint', count(social), count(*) FROM fall_sessions
  UNION ALL SELECT 'catches', 9, 'bigint', count(catches), count(*) FROM fall_sessions
  UNION ALL SELECT 'distance', 10, 'double', count(*) FILTER (distance IS NOT NULL AND NOT isnan(distance)), count(*) FROM fall_sessions
  UNION ALL SELECT 'experience', 11, 'bigint', count(experience), count(*) FROM fall_sessions
  UNION ALL SELECT 'received_at', 12, 'timestamp_ntz', count(received_at), count(*) FROM fall_sessions)
