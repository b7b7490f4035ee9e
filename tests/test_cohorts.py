"""Repeat purchases, drift between seasons and campaign lists on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from playerscope.operators import cohorts, stats


def test_repeat_purchases_count_players_until_they_are_no_longer_observed(spark):
    end, d = dt.date(2022, 11, 30), Decimal
    # Player 1 buys twice in a day, 2 again after two days, 3 is seen for one day; 4 only has a refund.
    rows = [(1, end, d("2.99"), 1), (1, end, d("1.99"), 2), (2, end - dt.timedelta(2), d("2.99"), 3), (2, end, d("9.99"), 4),
            (3, end - dt.timedelta(1), d("2.99"), 5), (3, end - dt.timedelta(1), d("2.99"), 5), (4, end, d("-2.99"), 6),
            (3, end + dt.timedelta(1), d("2.99"), 7)]
    payments = spark.createDataFrame(rows, "player_id long, payment_date date, amount decimal(18,2), transaction_id long")
    players = spark.createDataFrame([(1, 0), (1, 0), (2, 9)], "player_id long, player_type int")
    got = {tuple(r)[:5]: r.repeat_pct for r in cohorts.repeat_purchase_curve(players, payments).collect()}
    assert got == {("all", "all", 0, 3, 1): pytest.approx(100 / 3), ("all", "all", 2, 1, 1): 100,
                   ("player_type_label", "Walker", 0, 1, 1): 100, ("first_price", "1.99", 0, 1, 1): 100,
                   ("first_price", "2.99", 2, 1, 1): 100}


def test_feature_drift(spark):
    first = spark.createDataFrame([(float(x), 5.0) for x in (1, 2, 3, 4)], "a double, b double")
    second = spark.createDataFrame([(float(x), 5.0001) for x in (3, 4, 5, 6)], "a double, b double")
    got = {r.feature: r for r in stats.feature_drift(first, second, ["a", "b"]).collect()}
    assert (got["a"].shift, got["a"].mean, got["a"].next_mean, got["b"].shift) == (0.5, 2.5, 4.5, 0.0)
    alone = {r.feature: r for r in stats.feature_drift(first, second.where("a < 0"), ["a", "b"]).collect()}
    assert (alone["a"].players, alone["a"].next_players, alone["a"].next_mean, alone["a"].shift) == (4, 0, None, None)
    none = stats.feature_drift(first.where("a < 0"), second.where("a < 0"), ["a"]).collect()
    assert [tuple(r) for r in none] == [("a", 0, 0, None, None, None)]
