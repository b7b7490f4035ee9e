SELECT count(*) AS payers, count(clv) AS valued, avg(clv) AS mean_clv FROM player_value_full
