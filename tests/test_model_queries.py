"""Model queries over the game tables: held-out accuracy and scoring."""

from __future__ import annotations

import math

import pytest

from playerscope.plans import queries as q


def test_held_out_auc_of_the_churn_model(spark, data_root):
    rows = {r.split: r for r in q.churn_model_evaluation(spark, f"{data_root}/sf0.1").collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].players >= 1000
    assert rows["test"].auc >= 0.58


def test_scores_follow_the_fitted_coefficients(spark, sf001):
    coef = {r.term: r.coef for r in q.logistic_fit(spark, sf001).collect() if r.coef is not None}
    design = {r.player_id: r for r in q.design_matrix(spark, sf001).collect()}
    scores = q.churn_scores(spark, sf001).collect()
    assert len(scores) == len(design)
    for r in scores[:50]:
        row = design[r.player_id]
        eta = coef["intercept"] + sum(b * row[t] for t, b in coef.items() if t != "intercept")
        assert r.score == pytest.approx(1 / (1 + math.exp(-eta)), rel=1e-9)
        assert r.churn == row.churn
