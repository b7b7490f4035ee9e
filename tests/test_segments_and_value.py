"""Hand-worked RFM, band, value and churn cases, and bin edge cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playerscope.functions import bins
from playerscope.operators import churn, rfm, segments
from playerscope.sources.tables import PAYMENTS_SCHEMA, PLAYERS_SCHEMA

D = dt.date
T = dt.datetime(2022, 9, 1, 12, 0)


def _payments(spark, rows):
    return spark.createDataFrame([(i, p, d, Decimal(a) if a is not None else None, T)
                                  for i, (p, d, a) in enumerate(rows)], PAYMENTS_SCHEMA)


@pytest.fixture
def four_payers(spark):
    # Made-up players and payments for the test.
    players = spark.createDataFrame(
        [(1, D(2021, 1, 1), 0, 30, 1, 0, 0), (2, D(2020, 1, 1), 1, 20, 0, 2, 1),
         (3, D(2022, 8, 1), 0, 40, 2, 3, 0), (4, D(2019, 1, 1), 1, 50, 1, 1, 1),
         (4, D(2019, 1, 1), 1, 50, 1, 1, 1)], PLAYERS_SCHEMA)
    summer = _payments(spark, [(1, D(2022, 6, 1), "4.99"), (1, D(2022, 8, 9), "2.99"), (2, D(2022, 8, 8), "9.99"),
                               (3, D(2022, 8, 30), "2.99"), (4, D(2022, 5, 1), "2.99")])
    fall = _payments(spark, [(1, D(2022, 9, 5), "4.99"), (3, D(2022, 9, 5), "2.99"), (3, D(2022, 9, 6), "-2.99"),
                             (4, D(2022, 9, 7), "-2.99")])
    return players, summer, fall


@pytest.mark.parametrize("value_,label", [(3.0, "1-3"), (3.0001, "4-7"), (0.0, None), (11.0, "8-11"), (12.0, ">11"),
                                          (float("nan"), None), (None, None)])
def test_bins_are_right_closed(spark, value_, label):
    df = spark.createDataFrame([(value_,)], "x double")
    assert df.select(bins.bin_column("x", bins.SESSION_FREQUENCY)).first()[0] == label


def test_tenure_edges_and_inclusive_lowest(spark):
    df = spark.createDataFrame([(360 / 360,), (361 / 360,), (-0.5,), (0.0,)], "y double")
    plain = [r[0] for r in df.select(bins.bin_column("y", bins.SENIORITY)).collect()]
    inclusive = [r[0] for r in df.select(bins.bin_column("y", bins.PAYMENT_SENIORITY)).collect()]
    assert plain == ["0-1 years", "1-3 years", None, "0-1 years"]
    assert inclusive == ["0-1 years", "1-3 years", "0-1 years", "0-1 years"]


def test_age_placeholders(spark):
    df = spark.createDataFrame([(0,), (18,), (19,), (999,)], "age int")
    assert [r[0] for r in df.select(bins.bin_column("age", bins.AGE)).collect()] == [None, "0-18yo", "19-25yo", ">48yo"]


def test_equal_spend_gives_all_low(spark):
    players = spark.createDataFrame([(i, D(2022, 1, 1), 0, 30, 1, 0, 0) for i in range(5)], PLAYERS_SCHEMA)
    pay = _payments(spark, [(i, D(2022, 8, 1), "0.99") for i in range(5)])
    bands = [r.spend_band for r in segments.payment_segments(rfm.payment_rfm(players, pay)).collect()]
    assert bands == ["Low"] * 5


def test_session_rfm_counts_resends_once_and_keeps_orphans(spark, data_root):
    from playerscope.sources.tables import load_tables
    t = load_tables(spark, f"{data_root}/odd")
    base = rfm.session_rfm(t.players, t.summer_sessions)
    assert base.count() == base.select("player_id").distinct().count()
    total = base.agg(F.sum("frequency")).first()[0]
    assert total == t.summer_sessions.select("session_id").distinct().count()
    orphans = base.join(t.players, "player_id", "left_anti")
    assert orphans.where(F.col("gender").isNotNull()).count() == 0


def test_nan_distance_counts_as_missing(spark):
    from playerscope.sources.tables import SESSIONS_SCHEMA
    players = spark.createDataFrame([(1, D(2022, 1, 1), 0, 30, 1, 0, 0)], PLAYERS_SCHEMA)
    rows = [(1, 1, D(2022, 8, 1), 10, 1, 1, 1, 1, 1, float("nan"), 1, T),
            (2, 1, D(2022, 8, 2), -5, 1, 1, 1, 1, 1, 2.5, 1, T),
            (2, 1, D(2022, 8, 2), -5, 1, 1, 1, 1, 1, 2.5, 1, T)]
    sessions = spark.createDataFrame(rows, SESSIONS_SCHEMA)
    r = rfm.session_rfm(players, sessions).first()
    assert (r.frequency, r.total_duration, r.distance, r.recency_days) == (2, 5, 2.5, 28)
    assert not math.isnan(r.distance)


def test_percent_helpers(spark):
    from playerscope.functions.numeric import percent, percent_label, round_half_even
    df = spark.createDataFrame([(1, 8), (0, 0), (1, 3)], "a long, b long")
    got = df.select(percent("a", "b").alias("p"), percent_label(percent("a", "b", None)).alias("s")).collect()
    assert [(r.p, r.s) for r in got] == [(12.5, "12.5%"), (None, None), (33.33, "33.3%")]
    tie = spark.createDataFrame([(0.125,), (0.375,)], "x double").select(round_half_even("x", 2).alias("r"))
    assert [r.r for r in tie.collect()] == [0.12, 0.38]


def test_sessions_enriched_splits_hot_players(spark, data_root):
    from playerscope.sources.tables import load_tables
    t = load_tables(spark, f"{data_root}/odd")
    hot = rfm.heavy_hitters(t.summer_sessions, "player_id", 0.01)
    assert 1 <= len(hot) <= 101
    split = rfm.sessions_enriched(t.players, t.summer_sessions)
    plain = rfm.sessions_enriched(t.players, t.summer_sessions, hot_share=1.0)
    assert split.count() == plain.count() == t.summer_sessions.select("session_id").distinct().count()
    key = ["session_id", "gender", "age", "registration_date"]
    assert sorted(map(tuple, split.select(*key).collect())) == sorted(map(tuple, plain.select(*key).collect()))


def test_churn_by_segment_hand_worked(spark, four_payers):
    players, summer, fall = four_payers
    base = churn.churn_base(summer, fall)
    seg = segments.payment_segments(rfm.payment_rfm(players, summer))
    rows = {(r["dimension"], r["value"]): (r["payers"], r["churners"], r["churn_pct"])
            for r in churn.churn_by_segment(base, seg).collect()}
    # Player 1 paid again in the fall; 2 did not; 3's fall payments net to
    # zero; 4's fall refund is not zero spend.
    assert rows[("frequency_segment", "2")] == (1, 0, 0.0)
    assert rows[("frequency_segment", "1")] == (3, 2, 66.67)
    assert rows[("gender_label", "Male")] == (2, 1, 50.0)
    assert sum(p for (d, _), (p, _, _) in rows.items() if d == "player_type_label") == 4
