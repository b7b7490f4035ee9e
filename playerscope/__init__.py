"""playerscope: player analytics on Spark.

From a player register and logs of play sessions and in-game payments, the
library builds recency/frequency/monetary (RFM) profiles, segments,
lifecycle grids and lifetime-value estimates; labels and profiles churn;
fits and selects logistic churn models; and evaluates them with ROC
curves, cost-optimal cutoffs and lift tables.

Every operator is a function from Spark DataFrames to a DataFrame, so the
work is planned by Catalyst and runs distributed; only bounded results
(a coefficient vector, a handful of quantile edges) ever reach the driver.
"""

__version__ = "0.1.0"
