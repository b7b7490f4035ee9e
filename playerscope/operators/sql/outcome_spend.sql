SELECT player_id, count(*) AS fall_payments, sum(amount) AS fall_spend FROM fp GROUP BY player_id
