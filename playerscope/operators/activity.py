"""Reports over both seasons: daily activity, moves between lifecycle cells and
players who start to pay.

Events are reduced to one row per player and day, or per player, before
anything else, so an account with very many sessions is summed on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bins
from ..functions.dates import AS_OF, FALL_AS_OF
from ..functions.numeric import percent
from ..sources.tables import distinct_rows
from .rfm import outcome_spend, session_aggregate

REACH_DAYS = 30


def _players_by_day(sessions: DataFrame, reach_days: int) -> DataFrame:
    """Per day: sessions, active players, and by how many the players seen in
    the last ``reach_days`` days change.

    A player joins these on a day of play after a long enough break, and leaves
    ``reach_days`` days after the last day of play before one."""
    played = (distinct_rows(sessions, "session_id").where(F.col("session_date").isNotNull())
              .groupBy("player_id", F.col("session_date").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    own_days = Window.partitionBy("player_id").orderBy("day")
    last, following = F.lag("day").over(own_days), F.lead("day").over(own_days)
    marked = played.select(
        "day", "n", F.when(F.datediff("day", last) < reach_days, 0).otherwise(1).alias("joins"),
        F.when(F.datediff(following, "day") < reach_days, 0).otherwise(1).alias("leaves"))
    changes = marked.select(F.inline(F.array(
        F.struct("day", F.col("n").alias("sessions"), F.lit(1).alias("active"), F.col("joins").alias("change")),
        F.struct(F.date_add("day", reach_days).alias("day"), F.lit(0).cast("bigint").alias("sessions"),
                 F.lit(0).alias("active"), (-F.col("leaves")).alias("change")))))
    return changes.groupBy("day").agg(F.sum("sessions").alias("sessions"), F.sum("active").alias("active_players"),
                                      F.sum("change").alias("change"))


def _payments_by_day(payments: DataFrame) -> DataFrame:
    """Per day: payment rows, players with an amount above 0, and revenue."""
    paid = (distinct_rows(payments, "transaction_id").where(F.col("payment_date").isNotNull())
            .groupBy("player_id", F.col("payment_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("amount") > 0, F.lit(False))).alias("pays"),
                 F.sum("amount").alias("amount")))
    return paid.groupBy("day").agg(F.sum("n").alias("payments"), F.count_if("pays").alias("payers"),
                                   F.sum("amount").alias("revenue"))


def daily_activity(sessions: DataFrame, payments: DataFrame, reach_days: int = REACH_DAYS) -> DataFrame:
    """Per day with a session or payment: sessions, active players, players
    active in the ``reach_days`` days up to it, payers and revenue."""
    days = _players_by_day(sessions, reach_days).join(_payments_by_day(payments), "day", "full")
    # One row per calendar day, so the running sum is small.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast("bigint")
    figures = days.select(
        F.col("day").alias("activity_date"), F.coalesce("sessions", none).alias("sessions"),
        F.coalesce("active_players", none).alias("active_players"),
        F.coalesce(F.sum("change").over(upto), none).alias("active_30d"), F.coalesce("payers", none).alias("payers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"), "payments")
    return figures.where((F.col("sessions") > 0) | (F.col("payments") > 0)).select(
        "activity_date", "sessions", "active_players", "active_30d",
        F.try_divide(F.col("active_players").cast("double"), F.col("active_30d").cast("double")).alias("stickiness"),
        "payers", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("active_players").cast("double"))
        .alias("revenue_per_active"))


def _season_cells(sessions: DataFrame, as_of: dt.date, season: str) -> DataFrame:
    """Every player's frequency and recency segment; 'other' for a recency
    outside every bin."""
    return session_aggregate(sessions, as_of).select(
        "player_id", bins.bin_column("frequency", bins.SESSION_FREQUENCY).alias(f"{season}_frequency"),
        F.coalesce(bins.bin_column("recency_days", bins.RECENCY), F.lit("other")).alias(f"{season}_recency"))


def lifecycle_migration(summer_sessions: DataFrame, fall_sessions: DataFrame) -> DataFrame:
    """Players per summer and fall lifecycle cell, and their percentage of the
    summer cell. 'none' stands for a season without a session."""
    summer = _season_cells(summer_sessions, AS_OF, "summer")
    fall = _season_cells(fall_sessions, FALL_AS_OF, "fall")
    cells = ["summer_frequency", "summer_recency", "fall_frequency", "fall_recency"]
    moves = (summer.join(fall, "player_id", "full").select(*(F.coalesce(c, F.lit("none")).alias(c) for c in cells))
             .groupBy(*cells).agg(F.count(F.lit(1)).alias("players")))
    from_cell = F.sum("players").over(Window.partitionBy(*cells[:2]))
    return moves.withColumn("share_pct", percent(F.col("players"), from_cell, places=None))


CONVERSION_DIMENSIONS = ["frequency_segment", "recency_segment", "seniority_segment", "age_segment", "duration_band",
                         "gender_label", "player_type_label", "income_label", "fall_bonus"]


def nonpayer_conversion(session_segmented: DataFrame, payments: DataFrame, next_payments: DataFrame,
                        dimensions: list[str] = CONVERSION_DIMENSIONS) -> DataFrame:
    """Of the players who played without paying: how many spend in the next
    season, and how much on average, per value of each segment dimension."""
    paid = payments.select("player_id").distinct()
    spend = outcome_spend(next_payments).select("player_id", F.when(F.col("fall_spend") > 0, F.col("fall_spend"))
                                                .alias("spend"))
    rows = session_segmented.join(paid, "player_id", "left_anti").join(spend, "player_id", "left")
    stacked = (rows.select("spend", *(F.col(d).cast("string").alias(d) for d in dimensions))
               .unpivot(["spend"], dimensions, "dimension", "value").where(F.col("value").isNotNull()))
    per = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("players"),
                                                    F.count("spend").alias("converted"), F.sum("spend").alias("_spend"))
    return per.select("dimension", "value", "players", "converted",
                      percent("converted", "players", places=None).alias("conversion_pct"),
                      F.try_divide(F.col("_spend").cast("double"), F.col("converted").cast("double"))
                      .alias("mean_fall_spend"))
