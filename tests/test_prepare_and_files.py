"""Preparation operators and the CSV / export round trips."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import assert_same_rows

from playerscope.operators import prepare
from playerscope.sources.files import export_table, read_csv
from playerscope.sources.tables import PLAYERS_SCHEMA


@pytest.fixture
def small(spark):
    # Made-up rows for the test.
    rows = [(1, 0, 2.0, "a"), (2, 1, float("nan"), "b"), (3, None, None, "c"), (4, 1, 4.0, "a")]
    return spark.createDataFrame(rows, "id long, churn int, x double, g string")


def test_filters_and_missing(small):
    assert [r.id for r in prepare.filter_class(small, "churn", 1).collect()] == [2, 4]
    assert sorted(r.id for r in prepare.filter_class(small, "churn", 1, keep=False).collect()) == [1, 3]
    assert [r.id for r in prepare.drop_missing(small, ["x"]).collect()] == [1, 4]
    filled = {r.id: r.x for r in prepare.fill_missing(small, {"x": 0.0}).collect()}
    assert filled == {1: 2.0, 2: 0.0, 3: 0.0, 4: 4.0}
    cast = prepare.cast_columns(small, {"x": "int"}).collect()
    assert [r.x for r in cast] == [2, None, None, 4]


def test_projection_and_numeric(small):
    out = prepare.project_columns(small, keep=["x", "id"], rename={"x": "value"})
    assert out.columns == ["value", "id"]
    assert prepare.select_numeric(small).columns == ["id", "churn", "x"]


def test_one_hot_drops_lowest_level(small):
    out = prepare.one_hot(small, ["g"])
    assert out.columns == ["id", "churn", "x", "g_b", "g_c"]
    assert [(r.g_b, r.g_c) for r in out.orderBy("id").collect()] == [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_align_and_sort(small):
    out = prepare.align_features(small, ["x", "churn"], key="id")
    assert out.columns == ["id", "intercept", "x", "churn"]
    with pytest.raises(ValueError):
        prepare.align_features(small, ["missing"])
    ordered = [r.id for r in prepare.sort_rows(prepare.fill_missing(small, {"x": 0.0}), "x", "id").collect()]
    assert ordered == [4, 1, 2, 3]


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    players = spark.createDataFrame([(1, dt.date(2021, 5, 1), 0, 30, 1, 2, 0),
                                     (2, None, 1, None, 0, 3, 1)], PLAYERS_SCHEMA)
    export_table(players, f"{folder}/players_csv", fmt="csv")
    typed = read_csv(spark, f"{folder}/players_csv", schema=PLAYERS_SCHEMA)
    assert_same_rows([tuple(r) for r in typed.collect()], [tuple(r) for r in players.collect()])
    inferred = read_csv(spark, f"{folder}/players_csv", date_cols=("registration_date",))
    assert dict(inferred.dtypes)["registration_date"] == "date"
    back = export_table(players, f"{folder}/players_parquet")
    assert back.count() == 2
    with pytest.raises(Exception):
        export_table(players, f"{folder}/players_parquet")
