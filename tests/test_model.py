"""Logistic fitting against an independent numpy solver and closed forms."""

from __future__ import annotations

import numpy as np
import pytest

from playerscope.operators import logistic


def _numpy_fit(x, y, iters=50):
    xx = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(xx.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xx @ b))
        h = xx.T @ (xx * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(h, xx.T @ (y - p))
    p = 1 / (1 + np.exp(-xx @ b))
    h = xx.T @ (xx * (p * (1 - p))[:, None])
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


@pytest.fixture(scope="module")
def synthetic(spark):
    # Made-up players with a planted churn signal, for the test.
    rng = np.random.default_rng(11)
    n = 3000
    a = rng.integers(0, 2, n).astype(float)           # planted: lowers churn
    b = rng.integers(0, 2, n).astype(float)           # planted: raises churn
    c = rng.normal(50, 10, n)                         # noise in odd units
    d = rng.normal(size=n)                            # noise
    eta = -0.3 - 1.2 * a + 0.9 * b
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(i, float(a[i]), float(b[i]), float(c[i]), float(d[i]), 1.0, 2 * float(a[i]), int(y[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "player_id long, a double, b double, c double, d double, const double, "
                                     "a2 double, churn int").repartition(5)
    return df, np.column_stack([a, b, c, d]), y


def test_fit_matches_numpy(spark, synthetic):
    df, x, y = synthetic
    fit, table = logistic.logistic_fit(df, ["a", "b", "c", "d"])
    coef, se = _numpy_fit(x, y)
    assert fit.coef == pytest.approx(coef, rel=1e-6, abs=1e-8)
    assert fit.std_error == pytest.approx(se, rel=1e-6)
    rows = {r.term: r for r in table.collect()}
    assert rows["intercept"].aic == pytest.approx(2 * 5 - 2 * fit.log_likelihood)


def test_constant_and_collinear_predictors_get_null_rows(spark, synthetic):
    df, x, y = synthetic
    fit, table = logistic.logistic_fit(df, ["a", "const", "a2", "b"])
    rows = {r.term: r for r in table.collect()}
    assert rows["const"].coef is None and rows["a2"].coef is None
    coef, _ = _numpy_fit(x[:, :2], y)
    assert [rows["intercept"].coef, rows["a"].coef, rows["b"].coef] == pytest.approx(coef, rel=1e-6)


def test_one_factor_closed_form_equals_general_fit(spark, synthetic):
    df, _, _ = synthetic
    closed = {r.term: r for r in logistic.one_factor_fit(df, "a").collect()}
    fit, _ = logistic.logistic_fit(df, ["a"])
    assert closed["intercept"].coef == pytest.approx(fit.coef[0], rel=1e-7)
    assert closed["a"].coef == pytest.approx(fit.coef[1], rel=1e-7)
    assert closed["a"].std_error == pytest.approx(fit.std_error[1], rel=1e-6)
    assert closed["a"].p_value == pytest.approx(fit.p_value[1], rel=1e-6)


def test_stepwise_recovers_planted_signal(spark, synthetic):
    df, _, _ = synthetic
    result = logistic.stepwise_select(df, ["a", "b", "c", "d", "const", "a2"])
    assert set(result.terms) >= {"a", "b"}
    assert "const" not in result.terms and "a2" not in result.terms
    assert result.trace[0][2] == "a"


def test_separating_candidate_is_skipped(spark):
    rows = [(i, float(i % 2), float(i % 3), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "player_id long, sep double, other double, churn int")
    fits = logistic.fit_many(df, ["sep", "other"], "churn", {"sep": ["sep"], "other": ["other"]})
    assert fits["sep"] is None and fits["other"] is not None


def test_scores_and_importance(spark, synthetic):
    df, _, _ = synthetic
    fit, table = logistic.logistic_fit(df, ["a", "b"])
    scores = [r[0] for r in df.select(logistic.churn_probability(fit)).collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)
    ranks = [(r.term, r.rank) for r in logistic.feature_importance(table).orderBy("rank").collect()]
    assert ranks == [("a", 1), ("b", 2)]
