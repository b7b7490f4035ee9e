"""Selection and correlation within memory bounds, and fits without a maximum."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from playerscope.operators import logistic, stats
from playerscope.operators.quantiles import exact_quantiles

PROBS = {"low": 0.0, "a": 0.013, "q33": 0.33, "half": 0.5, "q66": 0.66, "high": 1.0}


@pytest.mark.parametrize("accuracy, held", [(10_000, 100_000), (50, 5)])
def test_a_tiny_bound_changes_no_quantile(spark, accuracy, held):
    rng = random.Random(accuracy)
    values = {"spread": [rng.gauss(0, 1) * 10 ** rng.randint(-3, 6) for _ in range(3001)],
              "ties": [float(rng.choice([0, 0, 0, 1, 5, 5, 99])) for _ in range(2000)] + [7.5],
              "one": [4.0], "infinite": [-math.inf] * 3 + [1.0, 2.0] + [math.inf] * 2}
    for name, own in values.items():
        df = spark.createDataFrame([(x,) for x in own] + [(None,), (math.nan,)], "x double").repartition(3)
        row = exact_quantiles(df, "x", PROBS, accuracy=accuracy, held=held).first()
        own.sort()
        assert row.n == len(own)
        for column, p in PROBS.items():
            h = (len(own) - 1) * p
            low, high = own[math.floor(h)], own[math.ceil(h)]
            assert row[column] == pytest.approx(low if low == high else low + (h - math.floor(h)) * (high - low)), name


def test_quantiles_of_no_values(spark):
    assert tuple(exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", {"q": 0.5}).first()) == (0, None)


def test_correlations_merged_over_levels(spark, monkeypatch):
    monkeypatch.setattr(stats, "_MERGED", 2)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)) + 1000
    rows = [(*map(float, r), 2.5) for r in x] + [(None, 1.0, 1.0, 2.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, same double").repartition(9)
    got = {(r.column_a, r.column_b): r.correlation for r in stats.correlation_matrix(df, ["a", "b", "c", "same"]).collect()}
    expected = np.corrcoef(x.T)
    for i, a in enumerate("abc"):
        assert got[a, "same"] is None
        for j, b in enumerate("abc"):
            assert got[a, b] == pytest.approx(expected[i, j], abs=1e-9)
    none = stats.correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert len(none) == 4 and all(r.correlation is None for r in none)


@pytest.mark.parametrize("rows", [20, 3000])
def test_separated_labels_have_no_fit(spark, rows):
    """Wholly separated, separated in one group only, and overlapping."""
    rng = np.random.default_rng(rows)
    x, noise = rng.normal(size=rows), rng.normal(size=rows)
    only_churners = (noise > 0.3) & (x > 0.2)
    for flag, churn, fits in ((noise > 0, x > 0.1, False), (only_churners, only_churners | (noise < -0.2), False),
                              (noise > 0, x + 3 * noise + 3 * rng.normal(size=rows) > 0, True)):
        df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x, flag, churn)],
                                   "x double, flag double, churn int").repartition(3)
        fit, table = logistic.logistic_fit(df, ["x", "flag"])
        assert (fit is not None) == fits
        assert all((r.coef is not None) == fits for r in table.collect())
