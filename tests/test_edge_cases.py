"""Empty inputs, one class, and players missing from one side (made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from playerscope.operators import churn, evaluation as ev, quantiles
from playerscope.sources.tables import PAYMENTS_SCHEMA, PLAYERS_SCHEMA, SESSIONS_SCHEMA

SCORED = "player_id long, churn int, score double"


def test_evaluation_of_no_rows(spark):
    empty = spark.createDataFrame([], SCORED)
    assert ev.score_rank(empty).count() == 0
    assert ev.lift_table(ev.score_buckets(ev.score_rank(empty), keep=("churn",))).count() == 0
    auc = ev.roc_auc(empty).first()
    assert (auc.positives, auc.negatives, auc.auc) == (0, 0, None)
    assert ev.roc_curve(empty).count() == 0
    assert {r.players for r in ev.confusion_matrix(empty).collect()} == {0}


def test_quantiles_of_no_rows(spark):
    empty = spark.createDataFrame([], "v double")
    r = quantiles.exact_quantiles(empty, "v", {"q": 0.5}).first()
    assert r.n == 0 and r.q is None
    assert quantiles.approx_quantiles(empty, "v", {"q": 0.5}).first().n == 0


def test_payer_without_session_counts_in_rate_not_in_model_table(spark):
    t = dt.datetime(2022, 9, 1)
    players = spark.createDataFrame([(1, dt.date(2021, 1, 1), 0, 30, 1, 2, 0),
                                     (2, dt.date(2021, 1, 1), 1, 25, 0, 1, 1)], PLAYERS_SCHEMA)
    sessions = spark.createDataFrame([(10, 1, dt.date(2022, 8, 1), 30, 1, 1, 1, 1, 1, 1.5, 100, t)], SESSIONS_SCHEMA)
    pay = spark.createDataFrame([(1, 1, dt.date(2022, 8, 1), Decimal("1.99"), t),
                                 (2, 2, dt.date(2022, 8, 2), Decimal("4.99"), t)], PAYMENTS_SCHEMA)
    fall = spark.createDataFrame([], PAYMENTS_SCHEMA)
    base = churn.churn_base(pay, fall)
    rate = churn.churn_rate(base, players).first()
    assert (rate.payers, rate.churners) == (2, 2)
    features = churn.churn_features(players, sessions, pay, fall)
    assert [r.player_id for r in features.collect()] == [1]


def test_unlabelled_codes_leave_the_model_table(spark):
    t = dt.datetime(2022, 9, 1)
    players = spark.createDataFrame([(1, dt.date(2021, 1, 1), 9, 30, 1, 2, 0),
                                     (2, dt.date(2021, 1, 1), 1, 25, 0, 7, 1)], PLAYERS_SCHEMA)
    sessions = spark.createDataFrame([(10, 1, dt.date(2022, 8, 1), 30, 1, 1, 1, 1, 1, 1.5, 100, t),
                                      (11, 2, dt.date(2022, 8, 1), 30, 1, 1, 1, 1, 1, 1.5, 100, t)], SESSIONS_SCHEMA)
    pay = spark.createDataFrame([(1, 1, dt.date(2022, 8, 1), Decimal("1.99"), t),
                                 (2, 2, dt.date(2022, 8, 2), Decimal("4.99"), t)], PAYMENTS_SCHEMA)
    assert churn.churn_features(players, sessions, pay, spark.createDataFrame([], PAYMENTS_SCHEMA)).count() == 0
