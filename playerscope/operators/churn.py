"""Churn labels, churn rates and the model table.

A payer churns when their next-season spend is exactly zero or absent: a
net-zero refunder churns, a net-negative one does not, and later play does
not matter. Every table here is keyed by player and built from per-player
aggregates, which all come out of their shuffles hash-partitioned on the
player key, so the joins between them need no further exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.dates import AS_OF, tenure_days
from ..functions.numeric import percent
from .prepare import one_hot
from .rfm import outcome_spend, payment_aggregate, player_attributes, session_aggregate


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def churn_label(spend: str = "outcome_spend"):
    """1 when next-season spend is zero or absent, else 0."""
    return (F.coalesce(F.col(spend), _zero()) == 0).cast("int")


def churn_base(payments: DataFrame, next_payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every payer of the season with next-season spend (0 when absent) and
    the churn label. Players who paid only in the next season are absent."""
    base = payment_aggregate(payments, as_of)
    outcome = outcome_spend(next_payments)
    joined = base.join(outcome, "player_id", "left")
    return joined.select("player_id", "frequency", "spend", "recency_days",
                         F.coalesce("fall_spend", _zero()).cast("decimal(28,2)").alias("outcome_spend"),
                         churn_label("fall_spend").alias("churn"))


def churn_rate(churn_base_df: DataFrame, players: DataFrame) -> DataFrame:
    """Payers, payers with a registration date, churners, and churners as a
    percentage of registered payers (orphan payers count as churners but not
    as registered)."""
    reg = player_attributes(players).select("player_id", "registration_date")
    joined = churn_base_df.join(reg, "player_id", "left")
    agg = joined.agg(F.count(F.lit(1)).alias("payers"),
                     F.count("registration_date").alias("registered"),
                     F.coalesce(F.sum("churn"), F.lit(0)).cast("bigint").alias("churners"))
    return agg.withColumn("churn_pct", percent("churners", "registered"))


SESSION_FEATURES = ["session_frequency", "session_duration", "session_recency", "stops", "gyms", "raids",
                    "social", "catches", "distance", "experience"]
ATTRIBUTE_FEATURES = ["fall_bonus", "gender", "age", "income", "player_type"]
PAYMENT_FEATURES = ["payment_frequency", "spend", "payment_recency"]
FEATURES = SESSION_FEATURES + ATTRIBUTE_FEATURES + PAYMENT_FEATURES + ["tenure_days"]


def churn_features(players: DataFrame, sessions: DataFrame, payments: DataFrame,
                   next_payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The model table: per player who both played and paid, nineteen
    numeric features and the churn label; rows with any missing value are
    dropped. Codes without a label become missing."""
    s = session_aggregate(sessions, as_of).select(
        "player_id", F.col("frequency").alias("session_frequency"),
        F.col("total_duration").alias("session_duration"), F.col("recency_days").alias("session_recency"),
        "stops", "gyms", "raids", "social", "catches", "distance", "experience")
    cb = churn_base(payments, next_payments, as_of).select(
        "player_id", F.col("frequency").alias("payment_frequency"), F.col("spend").cast("double").alias("spend"),
        F.col("recency_days").alias("payment_recency"), "churn")
    attrs = player_attributes(players).select(
        "player_id", "fall_bonus", labels.known_code("gender", labels.GENDER_LABELS).alias("gender"), "age",
        labels.known_code("income", labels.INCOME_LABELS).alias("income"),
        labels.known_code("player_type", labels.PLAYER_TYPE_LABELS).alias("player_type"),
        tenure_days("registration_date", as_of).alias("tenure_days"))
    # Inner joins are exact here: rows without attributes would be dropped
    # for their missing values anyway.
    table = s.join(cb, "player_id").join(attrs, "player_id")
    return table.select("player_id", *FEATURES, "churn").na.drop(subset=FEATURES + ["churn"])


# Coded features and their levels; the lowest level is the baseline.
DUMMIES = {"income": [0, 1, 2], "player_type": [0, 1, 2, 3]}
PREDICTORS = [f for f in FEATURES if f not in DUMMIES] + [f"{k}_{v}" for k, vs in DUMMIES.items() for v in vs[1:]]


def design_matrix(features: DataFrame) -> DataFrame:
    """Features as doubles, with income and player type dummy-coded against
    their lowest level (22 predictors); churn stays an integer."""
    plain = [F.col(f).cast("double").alias(f) for f in FEATURES if f not in DUMMIES]
    coded = one_hot(features.select("player_id", *plain, *DUMMIES, "churn"), list(DUMMIES), levels=DUMMIES)
    return coded.select("player_id", *PREDICTORS, "churn")


def churn_rate_by(features: DataFrame, dimensions: tuple = ("fall_bonus", "player_type")) -> DataFrame:
    """Players, churners and unrounded churn percentage per code of each
    dimension."""
    stacked = features.select("churn", *[F.col(d).cast("string").alias(d) for d in dimensions]) \
        .unpivot(["churn"], list(dimensions), "dimension", "value")
    agg = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("players"),
                                                    F.sum("churn").cast("bigint").alias("churners"))
    return agg.withColumn("churn_pct", percent("churners", "players", places=None))


# Segment dimensions of the payment base whose churn rates are compared.
CHURN_SEGMENT_DIMENSIONS = ["frequency_segment", "recency_segment", "seniority_segment", "age_segment",
                            "spend_band", "gender_label", "player_type_label", "income_label"]


def churn_by_segment(churn_base_df: DataFrame, payment_segmented: DataFrame,
                     dimensions: list[str] = CHURN_SEGMENT_DIMENSIONS) -> DataFrame:
    """Payers, churners and rounded churn percentage per value of each
    segment dimension of the payment base; players without a value in a
    dimension are left out of that dimension only.

    Both inputs are per-player aggregates keyed by player_id, so the join
    reuses their hash partitioning; the stacked rows are then reduced
    map-side to one partial row per dimension value before the small final
    shuffle."""
    seg = payment_segmented.select("player_id", *dimensions)
    joined = churn_base_df.select("player_id", "churn").join(seg, "player_id")
    stacked = (joined.select("churn", *dimensions)
               .unpivot(["churn"], dimensions, "dimension", "value")
               .where(F.col("value").isNotNull()))
    agg = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("payers"),
                                                    F.sum("churn").cast("bigint").alias("churners"))
    return agg.withColumn("churn_pct", percent("churners", "payers"))


def churn_by_lifecycle_cell(churn_base_df: DataFrame, payment_segmented: DataFrame) -> DataFrame:
    """Payers, churners and rounded churn percentage per observed payment
    frequency x recency cell."""
    cell = ["frequency_segment", "recency_segment"]
    seg = payment_segmented.select("player_id", *cell)
    joined = churn_base_df.select("player_id", "churn").join(seg, "player_id")
    agg = (joined.where(F.col("frequency_segment").isNotNull() & F.col("recency_segment").isNotNull())
           .groupBy(*cell)
           .agg(F.count(F.lit(1)).alias("payers"), F.sum("churn").cast("bigint").alias("churners")))
    return agg.withColumn("churn_pct", percent("churners", "payers"))
