"""The headline figures on players, spending, lifetime value and churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels

def _figures(rows: DataFrame, figures: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """One row per metric, dimension and non-null segment: the mean of the
    figure's non-null inputs, and their number. ``figures``: metric, dimension,
    segment and input. One shuffle of partial sums, whatever their number."""
    entries = F.array(*(F.struct(F.lit(metric).alias("metric"), F.lit(dimension).alias("dimension"),
                                 segment.cast("string").alias("segment"), value.cast("double").alias("value"))
                        for metric, dimension, segment, value in figures))
    return (rows.select(F.inline(entries)).where("segment IS NOT NULL AND value IS NOT NULL")
            .groupBy("metric", "dimension", "segment")
            .agg(F.count(F.lit(1)).alias("players"), F.avg("value").alias("value")))


def summary_findings(session_base: DataFrame, value_table: DataFrame, features: DataFrame) -> DataFrame:
    """How many payers pay only once, who the players are, what they spend and
    are worth, and who churns: metric, dimension, segment, players (rows with
    an input) and value (a mean or a percentage, unrounded).

    ``session_base`` has a row per player who played, ``value_table`` one per
    payer and ``features`` one per player of the churn model. Both dimension
    and segment are 'all' for a whole population.
    """
    every = F.lit("all")
    gender = labels.recode("gender", labels.GENDER_LABELS)
    male = F.when(gender.isNotNull(), F.when(gender == labels.GENDER_LABELS[0], 100.0).otherwise(0.0))
    played = _figures(session_base, [("male_pct", "all", every, male), ("mean_age", "all", every, F.col("age"))])
    paid = _figures(value_table, [
        ("one_payment_pct", "all", every, F.when(F.col("frequency") == 1, 100.0).otherwise(0.0)),
        ("mean_spend", "player_type_label", F.col("player_type_label"), F.col("spend")),
        ("mean_clv", "age_segment", F.col("age_segment"), F.col("clv")),
        ("mean_clv", "income_label", F.col("income_label"), F.col("clv"))])
    churned = 100.0 * F.col("churn")
    modelled = _figures(features, [
        ("churn_pct", "player_type_label", labels.recode("player_type", labels.PLAYER_TYPE_LABELS), churned),
        ("churn_pct", "fall_bonus", F.col("fall_bonus"), churned)])
    return played.unionByName(paid).unionByName(modelled)
