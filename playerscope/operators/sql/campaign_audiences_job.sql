, known AS (
  SELECT s.*, p.spend_band FROM session_segments s JOIN pl USING (player_id) LEFT JOIN payment_segments p USING (player_id))
SELECT player_id, 'champion_reward' AS campaign FROM known
WHERE recency_segment = '0-21d' AND frequency_segment = '>11' AND spend_band = 'High'
UNION ALL SELECT player_id, 'loyalty_discount' FROM known WHERE frequency_segment = '>11'
UNION ALL SELECT player_id, 'free_campaign' FROM known WHERE player_type_label IN ('Catcher', 'Walker')
UNION ALL SELECT player_id, 'group_event' FROM known WHERE player_type_label = 'Social'
UNION ALL SELECT player_id, 'starter_bundle' FROM known WHERE seniority_segment = '0-1 years'
