SELECT * FROM churn_features
