"""Statistics of the model table and the stratified split."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from playerscope.operators import sampling, stats


def test_welch_hand_worked(spark):
    rows = [(1, float(x)) for x in (1, 2, 3, 4, 5)] + [(0, float(x)) for x in (2, 4, 6, 8, 10)]
    df = spark.createDataFrame(rows, "churn int, f double")
    r = stats.welch_ttests(df, ["f"]).first()
    assert r.t == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)


def test_welch_constant_feature_is_null(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0), (0, 3.0), (0, 3.0)], "churn int, f double")
    r = stats.welch_ttests(df, ["f"]).first()
    assert r.t is None and r.df is None and r.p_value is None


def test_correlations_match_numpy_and_null_for_constant(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    rows = [(float(a), float(b), 1.0) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    got = {(r.column_a, r.column_b): r.correlation for r in stats.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert len(got) == 9
    assert got[("x", "y")] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0 and got[("c", "c")] is None and got[("x", "c")] is None


def test_class_means_and_segment_means(spark):
    rows = [(1, 0, 2.0), (1, 1, 4.0), (2, 0, 6.0), (2, 1, 10.0), (2, 1, 20.0)]
    df = spark.createDataFrame(rows, "player_type int, churn int, f double")
    cm = stats.class_means(df, ["f"]).first()
    assert (cm.overall_mean, cm.churner_mean, cm.retained_mean) == (pytest.approx(8.4), 34 / 3, 4.0)
    seg = {(r.player_type, r.group_name): (r.players, r.mean) for r in stats.segment_means(df, ["f"]).collect()}
    assert seg[(2, "all")] == (3, 12.0) and seg[(2, "churned")] == (2, 15.0) and seg[(1, "retained")] == (1, 2.0)


def test_quota_sizes():
    assert sampling.class_quotas({0: 289, 1: 211}, 0.3) == {0: 87, 1: 63}
    q = sampling.class_quotas({0: 7, 1: 3}, 0.3)
    assert sum(q.values()) == 3


@pytest.mark.parametrize("parts", [1, 7])
def test_stratified_split_sizes_and_stability(spark, parts):
    rows = [(i, 1 if i % 7 < 3 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "player_id long, churn int").repartition(parts)
    split = {r.player_id: r.split for r in sampling.stratified_split(df).collect()}
    test = [k for k, s in split.items() if s == "test"]
    assert len(split) == 1000 and len(test) == 300
    n1 = sum(1 for k in test if k % 7 < 3)
    share = 300 * sum(1 for k, c in rows if c == 1) / 1000
    assert abs(n1 - share) <= 1
    again = {r.player_id: r.split for r in sampling.stratified_split(df.repartition(3)).collect()}
    assert again == split


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_split_takes_the_lowest_hashes_of_every_class(spark, monkeypatch, share):
    # Few parts and a small border force several passes; one key repeats.
    monkeypatch.setattr(sampling, "STEP", 4)
    monkeypatch.setattr(sampling, "BORDER_ROWS", 3)
    rows = [(i, i % 3 if i % 3 < 2 else None) for i in range(300)] + [(7, 1)] * 20
    df = spark.createDataFrame(rows, "player_id long, churn int")
    hashed = df.selectExpr("churn", "xxhash64(1, player_id) AS h", "player_id").collect()
    quota = sampling.class_quotas(Counter(r.churn for r in hashed), share) if share else {}
    expected = Counter()
    for c in (0, 1, None):
        own = sorted((r.h, r.player_id) for r in hashed if r.churn == c)
        expected.update((k, "test" if i < quota.get(c, 0) else "train") for i, (_, k) in enumerate(own))
    got = Counter((r.player_id, r.split) for r in sampling.stratified_split(df, test_share=share).collect())
    assert got == expected


def test_grouped_correlations_per_group(spark):
    from playerscope.operators.stats import grouped_correlations
    # Made-up rows: group b has a constant column, one row has no group.
    rows = [("a", 1.0, 2.0, 5.0), ("a", 2.0, 4.5, 5.0), ("a", 3.0, 5.5, 1.0), ("a", 4.0, 8.0, 0.0),
            ("b", 1.0, 3.0, 7.0), ("b", 2.0, 1.0, 7.0), ("b", 3.0, 2.0, 7.0), (None, 9.0, -9.0, 9.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double, z double").repartition(3)
    got = {(r.g, r.column_a, r.column_b): r.correlation for r in grouped_correlations(df, ["x", "y", "z"], "g").collect()}
    assert len(got) == 18
    a = np.array([r[1:] for r in rows if r[0] == "a"])
    assert got[("a", "x", "y")] == pytest.approx(np.corrcoef(a[:, 0], a[:, 1])[0, 1], rel=1e-12)
    assert got[("a", "y", "z")] == pytest.approx(np.corrcoef(a[:, 1], a[:, 2])[0, 1], rel=1e-12)
    assert got[("b", "x", "z")] is None and got[("b", "z", "z")] is None
    assert got[("b", "x", "x")] == 1.0
