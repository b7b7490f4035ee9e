"""Queries without a SQL statement of their result, checked on the real
tables: sketch quantiles against the exact ranks, and stepwise selection's
final model by brute force with an independent numpy solver."""

from __future__ import annotations

import math

import numpy as np
import pytest
from test_model import _numpy_fit

from playerscope.operators import churn, logistic, rfm
from playerscope.plans import queries as q
from playerscope.sources.tables import load_tables


def _values(df, column):
    x = np.array([r[0] for r in df.select(column).collect() if r[0] is not None], dtype=float)
    return np.sort(x[~np.isnan(x)])


def test_sketch_band_edges_are_within_rank_bound(spark, sf001):
    t = load_tables(spark, sf001)
    bases = {"duration": _values(rfm.session_rfm(t.players, t.summer_sessions), "total_duration"),
             "spend": _values(rfm.payment_rfm(t.players, t.summer_payments), "spend")}
    rows = {r.measure: r for r in q.value_quantiles_approx(spark, sf001).collect()}
    assert set(rows) == set(bases)
    for measure, x in bases.items():
        n = len(x)
        assert rows[measure].n == n
        tol = n / 10000 + 1
        for name, p in [("q33", 0.33), ("q66", 0.66)]:
            v = float(rows[measure][name])
            assert v in x                                   # a value of the data
            below, upto = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert below - tol <= p * n <= upto + tol


def _p(coef, se):
    return np.array([math.erfc(abs(b / s) / math.sqrt(2.0)) for b, s in zip(coef, se)])


def _loglik(x, y, coef):
    eta = np.hstack([np.ones((len(x), 1)), x]) @ coef
    return float(np.sum(y * eta - np.logaddexp(0.0, eta)))


def _try_fit(x, y):
    try:
        coef, se = _numpy_fit(x, y)
    except np.linalg.LinAlgError:
        return None
    if not (np.all(np.isfinite(coef)) and np.all(np.isfinite(se))):
        return None
    return coef, se


def test_stepwise_final_model_meets_its_stopping_rules(spark, sf001):
    t = load_tables(spark, sf001)
    design = churn.design_matrix(churn.churn_features(t.players, t.summer_sessions, t.summer_payments,
                                                      t.fall_payments))
    result = logistic.stepwise_select(design, churn.PREDICTORS)
    pdf = design.toPandas()
    y = pdf["churn"].to_numpy(dtype=float)
    chosen = list(result.terms)
    assert chosen, "the real tables carry churn signal"
    assert result.fit.terms == ["intercept", *chosen]

    fitted = _try_fit(pdf[chosen].to_numpy(dtype=float), y)
    assert fitted is not None
    coef, se = fitted
    assert result.fit.coef == pytest.approx(coef, rel=1e-5, abs=1e-8)
    # Stay rule: every chosen term is significant in the final model.
    assert np.all(_p(coef, se)[1:] <= 0.05)

    # Entry rule: no left-out predictor would enter (significant and lowering AIC).
    aic = 2 * (len(chosen) + 1) - 2 * _loglik(pdf[chosen].to_numpy(dtype=float), y, coef)
    for term in churn.PREDICTORS:
        if term in chosen or pdf[term].nunique() < 2:
            continue
        x = pdf[[*chosen, term]].to_numpy(dtype=float)
        fitted = _try_fit(x, y)
        if fitted is None:
            continue
        c2, s2 = fitted
        aic2 = 2 * (len(chosen) + 2) - 2 * _loglik(x, y, c2)
        assert _p(c2, s2)[-1] >= 0.05 or aic2 >= aic, term


def test_correlations_by_split_match_numpy(spark, sf001):
    got = {(r.split, r.column_a, r.column_b): r.correlation
           for r in q.feature_correlations_by_split(spark, sf001).collect()}
    features = q.churn_features(spark, sf001).join(q.stratified_split(spark, sf001), "player_id").toPandas()
    columns = churn.FEATURES + ["churn"]
    assert len(got) == 2 * len(columns) ** 2
    for part, rows in features.groupby("split"):
        x = rows[columns].to_numpy(dtype=float)
        expected = np.corrcoef(x, rowvar=False)
        for i, a in enumerate(columns):
            for j, b in enumerate(columns):
                value = got[(part, a, b)]
                if np.isnan(expected[i, j]):
                    assert value is None
                else:
                    assert value == pytest.approx(expected[i, j], rel=1e-9, abs=1e-12)
