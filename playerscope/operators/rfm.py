"""Per-player recency/frequency/monetary (RFM) base tables.

Events are aggregated per player *before* the player attributes are
attached, so the join sees one row per player instead of one per event.
The aggregate is partial-then-final: a player holding a large share of all
sessions is reduced on the map side to one row per task before the
shuffle. Resent events are collapsed first on their key, which spreads
evenly because event keys are unique per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import AS_OF, recency_days, tenure_days, tenure_years
from ..functions.numeric import nan_to_null
from ..sources.tables import PLAYER_ATTRIBUTES, SESSION_MEASURES, distinct_rows


def player_attributes(players: DataFrame) -> DataFrame:
    """One row per player with the attributes the reports use."""
    return distinct_rows(players, "player_id").select("player_id", *PLAYER_ATTRIBUTES)


def attach_attributes(base: DataFrame, players: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Left-join player attributes (orphans keep null attributes) and add tenure.

    The attribute table grows with the data, so no broadcast is forced;
    adaptive execution broadcasts it at run time when it is small.
    """
    joined = base.join(player_attributes(players), "player_id", "left")
    return joined.withColumns({
        "tenure_days": tenure_days("registration_date", as_of),
    }).withColumn("tenure_years", tenure_years("tenure_days"))


def session_aggregate(sessions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per player with a session: session count, total duration, last day,
    recency and seven activity sums (NaN distance counts as missing)."""
    events = distinct_rows(sessions, "session_id")
    sums = [F.sum(nan_to_null(m) if m == "distance" else F.col(m)).alias(m) for m in SESSION_MEASURES]
    return (events.groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum("duration").alias("total_duration"),
                 F.max("session_date").alias("last_session_date"),
                 *sums)
            .withColumn("recency_days", recency_days("last_session_date", as_of)))


def session_rfm(players: DataFrame, sessions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per player with a session: session count, total duration, last day and
    recency, seven activity sums, attributes and tenure."""
    out = attach_attributes(session_aggregate(sessions, as_of), players, as_of)
    return out.select("player_id", "frequency", "total_duration", "last_session_date", "recency_days",
                      *SESSION_MEASURES, *PLAYER_ATTRIBUTES, "tenure_days", "tenure_years")


def payment_aggregate(payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per payer: transaction count (refunds and null amounts included),
    exact decimal spend, last payment day and recency."""
    events = distinct_rows(payments, "transaction_id")
    return (events.groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum("amount").alias("spend"),
                 F.max("payment_date").alias("last_payment_date"))
            .withColumn("recency_days", recency_days("last_payment_date", as_of)))


def payment_rfm(players: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per player with a payment: the payment base."""
    out = attach_attributes(payment_aggregate(payments, as_of), players, as_of)
    return out.select("player_id", "frequency", "spend", "last_payment_date", "recency_days",
                      *PLAYER_ATTRIBUTES, "tenure_days", "tenure_years")


def outcome_spend(next_payments: DataFrame) -> DataFrame:
    """Next-season spend per player: payment count and exact decimal total,
    refunds included (so it may be zero or negative)."""
    events = distinct_rows(next_payments, "transaction_id")
    return (events.groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("fall_payments"), F.sum("amount").alias("fall_spend")))


def heavy_hitters(events: DataFrame, key: str = "player_id", share: float = 0.01) -> list:
    """Keys holding more than ``share`` of all events (at most 1 / share of
    them), from a per-key count that is reduced map-side."""
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return [r[key] for r in counts.where(F.col("_n") > total * share).collect()]


def sessions_enriched(players: DataFrame, sessions: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Every distinct session with its player's attributes; orphans kept.

    This is an event-grain join. A player holding a large share of all
    sessions would put all of them into one join task, so players above
    ``hot_share`` of the sessions are joined separately against a broadcast
    of just their attribute rows (at most 1 / ``hot_share`` rows); all other
    sessions take the ordinary shuffled (or adaptively broadcast) join.
    """
    events = distinct_rows(sessions, "session_id")
    attrs = player_attributes(players)
    columns = ["session_id", "player_id", *[c for c in events.columns if c not in ("session_id", "player_id")],
               *PLAYER_ATTRIBUTES]
    hot = heavy_hitters(sessions, "player_id", hot_share)
    if not hot:
        return events.join(attrs, "player_id", "left").select(*columns)
    is_hot = F.col("player_id").isin(hot)
    cold = events.where(~is_hot).join(attrs.where(~is_hot), "player_id", "left")
    heavy = events.where(is_hot).join(F.broadcast(attrs.where(is_hot)), "player_id", "left")
    return cold.select(*columns).unionByName(heavy.select(*columns))
