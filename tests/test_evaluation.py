"""Evaluation operators on hand-worked scored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playerscope.operators import evaluation as ev

SCORES = [0.9, 0.8, 0.7, 0.5, 0.5, 0.4, 0.3, 0.3, 0.2, 0.1]
CHURN = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]


@pytest.fixture
def ten(spark):
    # Made-up scored players for the test.
    rows = [(i + 1, c, s, "train" if i % 2 else "validation") for i, (s, c) in enumerate(zip(SCORES, CHURN))]
    return spark.createDataFrame(rows, "player_id long, churn int, score double, split string")


def test_confusion_and_rates(ten):
    cm = {(r.actual, r.predicted): r.players for r in ev.confusion_matrix(ten).collect()}
    assert cm == {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2}
    m = ev.classification_metrics(ten).first()
    assert (m.accuracy, m.precision, m.sensitivity, m.specificity) == (70.0, 66.67, 50.0, 83.33)
    assert m.auc == pytest.approx(100 * 19 / 24, abs=0.005)


def test_outcome_tags_count_equal_scores_as_positive(ten):
    tags = {}
    for r in ev.outcome_tags(ten).collect():
        tags[r.outcome] = tags.get(r.outcome, 0) + 1
    assert tags == {"TN": 4, "FP": 2, "FN": 1, "TP": 3}


def test_auc_exact_and_binned(ten):
    exact = ev.roc_auc(ten).first()
    assert (exact.positives, exact.negatives) == (4, 6)
    assert exact.auc == pytest.approx(19 / 24)
    assert ev.roc_auc_binned(ten).first().auc == pytest.approx(19 / 24)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.4)], "player_id long, churn int, score double")
    assert ev.roc_auc(df).first().auc is None
    assert ev.roc_curve(df).count() == 0


def test_roc_curve_is_monotone_and_reaches_one(ten):
    rows = ev.roc_curve(ten).collect()
    origin = [r for r in rows if r.threshold is None]
    assert len(origin) == 1 and origin[0].fpr == 0.0 and origin[0].tpr == 0.0
    curve = sorted((r for r in rows if r.threshold is not None), key=lambda r: -r.threshold)
    assert len(curve) == len(set(SCORES))
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(curve, curve[1:]))
    assert curve[-1].fpr == 1.0 and curve[-1].tpr == 1.0


def test_cost_sweep_and_optimal_cutoff(ten):
    costs = ev.cost_by_cutoff(ten)
    assert costs.count() == 98
    best = ev.optimal_cutoff(costs).first()
    assert best.cutoff == pytest.approx(0.20) and best.cost == pytest.approx(11.96)
    # Brute force over the grid.
    for r in costs.collect():
        fp = sum(1 for s, c in zip(SCORES, CHURN) if c == 0 and s > r.cutoff)
        fn = sum(1 for s, c in zip(SCORES, CHURN) if c == 1 and not s > r.cutoff)
        assert (r.false_positives, r.false_negatives) == (fp, fn)


def test_accuracy_sweep_matches_brute_force(ten):
    rows = ev.accuracy_by_cutoff(ten).collect()
    assert [r.cutoff for r in rows] == [k / 100 for k in range(10, 81, 5)]
    data = list(zip(SCORES, CHURN, ["validation" if i % 2 == 0 else "train" for i in range(10)]))
    for r in rows:
        for part, got in (("train", r.train_accuracy), ("validation", r.validation_accuracy)):
            sub = [(s, c) for s, c, p in data if p == part]
            assert got == pytest.approx(sum((s > r.cutoff) == (c == 1) for s, c in sub) / len(sub))


def test_lift_table_hand_worked(ten):
    ranked = ev.score_rank(ten)
    lift = ev.lift_table(ev.score_buckets(ranked, keep=("churn",))).orderBy("bucket").collect()
    assert [r.gain_pct for r in lift] == pytest.approx([25, 50, 50, 75, 75, 75, 100, 100, 100, 100])
    assert [r.cum_lift for r in lift] == pytest.approx([2.5, 2.5, 1.6667, 1.875, 1.5, 1.25, 1.4286, 1.25, 1.1111, 1],
                                                       abs=1e-4)


def test_score_rank_ties_by_key_and_bucket_sizes(spark):
    rows = [(i, i % 2, float(i % 3) / 10) for i in range(25)]
    df = spark.createDataFrame(rows, "player_id long, churn int, score double")
    ranked = ev.score_rank(df)
    got = [r.player_id for r in ranked.orderBy("position").collect()]
    assert got == [k for k, _, _ in sorted(rows, key=lambda r: (-r[2], r[0]))]
    assert sorted(r.position for r in ranked.collect()) == list(range(25))
    sizes = ev.score_buckets(ranked).groupBy("bucket").count().orderBy("bucket").collect()
    assert [r["count"] for r in sizes] == [3, 2, 3, 2, 3, 2, 2, 3, 2, 3]


def test_single_row_gets_bucket_one(spark):
    df = spark.createDataFrame([(7, 1, 0.4)], "player_id long, churn int, score double")
    assert ev.score_buckets(ev.score_rank(df)).first().bucket == 1


def test_metrics_at_optimal_cutoff(ten):
    m = ev.metrics_at_optimal_cutoff(ten).first()
    assert m.cutoff == pytest.approx(0.2)
    assert (m.tp, m.fp, m.fn, m.tn) == (4, 5, 0, 1)
    assert m.sensitivity == 100.0


def test_precision_without_predicted_positives_is_zero(spark):
    df = spark.createDataFrame([(1, 1, 0.1), (2, 0, 0.2)], "player_id long, churn int, score double")
    m = ev.classification_metrics(df).first()
    assert m.precision == 0.0 and m.sensitivity == 0.0


def test_binned_auc_with_concentrated_scores(spark):
    import random
    rng = random.Random(5)
    # Scores crowded into a narrow interval, with a real signal.
    rows = []
    for i in range(4000):
        churn = i % 3 == 0
        rows.append((i, int(churn), 0.5 + 1e-4 * rng.random() + (2e-5 if churn else 0.0)))
    df = spark.createDataFrame(rows, "player_id long, churn int, score double")
    exact = ev.roc_auc(df).first().auc
    assert abs(ev.roc_auc_binned(df).first().auc - exact) <= 0.005


def test_binned_auc_with_a_rare_class_next_to_a_heavy_score(spark):
    # Over half of the rows are negatives at 0.5; the few positives lie just above.
    df = spark.range(200_000).selectExpr(
        "CAST(id < 100 AS INT) AS churn",
        "CASE WHEN id < 100 THEN 0.5 + id / 1e7 WHEN id < 120150 THEN 0.5 ELSE 0.5 + (id - 120000) / 1e6 END AS score")
    exact = ev.roc_auc(df).first()
    binned = ev.roc_auc_binned(df).first()
    assert exact[:2] == binned[:2] and abs(binned.auc - exact.auc) <= 0.001


def test_metrics_per_group_equal_those_of_each_group_alone(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.9), ("a", 0, 0.2), ("a", 1, None), ("b", 0, 0.5), ("b", 1, 0.6), ("b", None, 0.1),
            (None, 1, 0.4), (None, 0, 0.7)]
    df = spark.createDataFrame(rows, "part string, churn int, score double")
    for r in ev.classification_metrics(df, by=["part"]).collect():
        alone = ev.classification_metrics(df.where(df.part.eqNullSafe(r.part))).first()
        assert r[1:] == alone[:]
