"""How players stay and come back: retention per sign-up month, waits between
purchases, and the effect of the fall bonus among players who are alike."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bins, labels
from ..functions.dates import FALL_AS_OF, tenure_years
from ..sources.tables import distinct_rows
from .rfm import outcome_spend


def retention_cohorts(players: DataFrame, sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Of the players who signed up in a month, how many play and pay in each
    later month in which at least one of them plays.

    Events are reduced to one row per player and month before they meet the
    players."""
    played = sessions.select("player_id", F.trunc("session_date", "month").alias("activity_month"),
                             F.lit(1).alias("active"), F.lit(0).alias("paid"))
    paid = payments.where("amount > 0").select("player_id", F.trunc("payment_date", "month").alias("activity_month"),
                                               F.lit(0).alias("active"), F.lit(1).alias("paid"))
    months = played.unionByName(paid).groupBy("player_id", "activity_month").agg(
        F.max("active").alias("active"), F.max("paid").alias("paid"))
    cohorts = distinct_rows(players, "player_id").where("registration_date IS NOT NULL").select(
        "player_id", F.trunc("registration_date", "month").alias("cohort_month"))
    seen = (months.join(cohorts, "player_id").where("activity_month >= cohort_month")
            .groupBy("cohort_month", "activity_month")
            .agg(F.sum("active").alias("active"), F.sum("paid").alias("payers")).where("active > 0"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("players"))
    return seen.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "players", "active", "payers",
        (100.0 * F.col("active") / F.col("players")).alias("retention_pct"))


def repeat_purchase_curve(players: DataFrame, payments: DataFrame, observed_until: dt.date = FALL_AS_OF) -> DataFrame:
    """Share of payers who have bought again some days after their first
    purchase (Kaplan-Meier), over all players, per player type and per lowest
    price of the first day. One row per group and wait that occurs.

    Players without a second purchase count as observed until
    ``observed_until``. Refunds are no purchases."""
    days = (payments.dropDuplicates().where((F.col("amount") > 0) & (F.col("payment_date") <= F.lit(observed_until)))
            .groupBy("player_id", F.col("payment_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("price")))
    # A player has at most one row per calendar day.
    own_days = Window.partitionBy("player_id").orderBy("day")
    first = (days.withColumns({"nth": F.row_number().over(own_days), "following": F.lead("day").over(own_days)})
             .where("nth = 1").withColumn("wait", F.when(F.col("n") > 1, 0).otherwise(F.datediff("following", "day"))))
    types = distinct_rows(players, "player_id").select(
        "player_id", labels.recode("player_type", labels.PLAYER_TYPE_LABELS).alias("player_type_label"))
    lasting = first.join(types, "player_id", "left").select(
        F.coalesce("wait", F.datediff(F.lit(observed_until), "day")).alias("day"),
        F.col("wait").isNotNull().cast("bigint").alias("repeated"), F.lit("all").alias("all"), "player_type_label",
        F.col("price").cast("string").alias("first_price"))
    per = (lasting.unpivot(["day", "repeated"], ["all", "player_type_label", "first_price"], "dimension", "value")
           .where("value IS NOT NULL").groupBy("dimension", "value", "day")
           .agg(F.count(F.lit(1)).alias("ending"), F.sum("repeated").alias("repeats")))
    group = Window.partitionBy("dimension", "value")
    at_risk = per.withColumn("at_risk", F.sum("ending").over(group.orderBy(F.desc("day"))))
    left = F.product(1 - F.col("repeats") / F.col("at_risk")).over(group.orderBy("day"))
    return at_risk.where("repeats > 0").select("dimension", "value", "day", "at_risk", "repeats",
                                               (100 * (1 - left)).alias("repeat_pct"))


def bonus_effect(features: DataFrame, next_payments: DataFrame) -> DataFrame:
    """How churn (in percentage points) and next-season spend differ between
    players with and without the fall bonus.

    ``raw_diff`` compares all of them. The other figures compare only players
    of the same type, recency and seniority segment, and weigh each such cell by
    its players with the bonus. One row per player type, and 'all'."""
    spend = outcome_spend(next_payments).select("player_id", F.col("fall_spend").cast("double").alias("next_spend"))
    rows = features.join(spend, "player_id", "left").select(
        labels.recode("player_type", labels.PLAYER_TYPE_LABELS).alias("player_type_label"),
        bins.bin_column("session_recency", bins.RECENCY).alias("recency_segment"),
        bins.bin_column(tenure_years("tenure_days"), bins.SENIORITY).alias("seniority_segment"),
        (F.col("fall_bonus") == 1).alias("bonus"), "churn", F.coalesce("next_spend", F.lit(0.0)).alias("next_spend"))
    with_, without = F.col("bonus"), ~F.col("bonus")
    cells = rows.groupBy("player_type_label", "recency_segment", "seniority_segment").agg(
        F.count_if(with_).alias("w"), F.count_if(without).alias("u"),
        F.sum(F.when(with_, F.col("churn")).otherwise(0)).alias("w_churn"),
        F.sum(F.when(without, F.col("churn")).otherwise(0)).alias("u_churn"),
        F.avg(F.when(with_, F.col("next_spend"))).alias("w_spend"),
        F.avg(F.when(without, F.col("next_spend"))).alias("u_spend"))
    w, u = F.col("w"), F.col("u")
    p, q = F.try_divide(100.0 * F.col("w_churn"), w), F.try_divide(100.0 * F.col("u_churn"), u)
    both = (w > 0) & (u > 0)
    weighed = cells.select(
        F.explode(F.array("player_type_label", F.lit("all"))).alias("player_type_label"), "w", "u", "w_churn", "u_churn",
        F.when(both, w).alias("matched"), F.when(both, w * (p - q)).alias("churn_gap"),
        F.when(both, w * (F.col("w_spend") - F.col("u_spend"))).alias("spend_gap"),
        F.when(both, w * w * (F.try_divide(p * (100 - p), w) + F.try_divide(q * (100 - q), u))).alias("variance"))
    total = weighed.groupBy("player_type_label").agg(
        F.sum("w").alias("treated"), F.sum("u").alias("untreated"),
        F.coalesce(F.sum("matched"), F.lit(0)).alias("matched"),
        *(F.sum(c).alias(c) for c in ("w_churn", "u_churn", "churn_gap", "spend_gap", "variance")))
    figures = {
        "raw_diff": F.try_divide(100.0 * F.col("w_churn"), F.col("treated"))
        - F.try_divide(100.0 * F.col("u_churn"), F.col("untreated")),
        "churn_diff": F.try_divide(F.col("churn_gap"), F.col("matched")),
        "std_error": F.try_divide(F.sqrt("variance"), F.col("matched")),
        "spend_diff": F.try_divide(F.col("spend_gap"), F.col("matched")),
    }
    return total.select("player_type_label", "treated", "untreated", "matched",
                        *(F.round(value, 6).alias(name) for name, value in figures.items()))
