"""Cases in which results once depended on rounding, caps or leftovers."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from decimal import Decimal

import numpy as np

from playerscope.operators import logistic, stats
from playerscope.plans import queries
from playerscope.sources.tables import PAYMENTS_SCHEMA
from playerscope.streaming import rfm_stream


def test_constant_column_has_no_correlation(spark):
    rows = [(0.99, float(i), i % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "price double, x double, part int").repartition(5)
    got = {(r.column_a, r.column_b): r.correlation for r in stats.correlation_matrix(df, ["price", "x"]).collect()}
    assert got == {("price", "price"): None, ("price", "x"): None, ("x", "price"): None, ("x", "x"): 1.0}
    grouped = stats.grouped_correlations(df, ["price", "x"], "part").collect()
    assert all((r.correlation is None) == ("price" in (r.column_a, r.column_b)) for r in grouped)


def test_stronger_predictor_enters_first_when_p_values_underflow(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=40_000), rng.normal(size=40_000)
    y = (rng.random(40_000) < 1 / (1 + np.exp(-(0.8 * a + 2.5 * b)))).astype(int)
    df = spark.createDataFrame([(float(p), float(q), int(r)) for p, q, r in zip(a, b, y)], "a double, b double, churn int")
    result = logistic.stepwise_select(df, ["a", "b"])
    assert [term for _, action, term, _, _ in result.trace if action == "add"] == ["b", "a"]


def test_fit_converges_where_a_full_step_overshoots(spark):
    # A warm start far from the maximum makes the first full Newton step overshoot.
    x = np.linspace(-3, 3, 400)
    y = (np.arange(400) * 7 % 10 < 10 / (1 + np.exp(-x))).astype(int)
    df = spark.createDataFrame([(float(p), int(q)) for p, q in zip(x, y)], "x double, churn int")
    far = logistic.LogitFit([logistic.INTERCEPT, "x"], np.array([0.0, 3.5]), np.ones(2), 0.0, True, 0, 400)
    near = logistic.fit_many(df, ["x"], "churn", {"m": ["x"]})["m"]
    again = logistic.fit_many(df, ["x"], "churn", {"m": ["x"]}, start=far)["m"]
    assert np.allclose(near.coef, again.coef, atol=1e-6)


def test_interrupted_stream_batch_leaves_nothing_in_the_result(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.date(2022, 8, 1)
    # Made-up payments for the test.
    rows = [(i, i % 4, day, Decimal("0.99"), dt.datetime(2022, 8, 1)) for i in range(8)]
    spark.createDataFrame(rows, PAYMENTS_SCHEMA).write.parquet(f"{base}/source")
    rfm_stream.payment_rfm_stream(spark, f"{base}/source", f"{base}/first", f"{base}/c1")
    # The files of an attempt that was lost before its commit.
    (done,) = rfm_stream._committed(spark, f"{base}/first").values()
    shutil.copytree(done, f"{base}/second/batch-000000000000-lost", ignore=shutil.ignore_patterns("_SUCCESS", "*.crc"))
    assert rfm_stream.read_result(spark, f"{base}/second") is None
    rfm_stream.payment_rfm_stream(spark, f"{base}/source", f"{base}/second", f"{base}/c2")
    assert {r.player_id: r.frequency for r in rfm_stream.read_result(spark, f"{base}/second").collect()} == \
        {0: 2, 1: 2, 2: 2, 3: 2}


def test_report_needs_only_its_own_tables(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{data_root}/sf0.001/fall_payments.parquet", folder)
    assert queries.outcome_spend(spark, folder).count() > 0
