SELECT player_id, frequency, spend, recency_days, outcome_spend, churn FROM churn_base
