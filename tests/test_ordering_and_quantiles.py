"""Banded global order and exact quantiles against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerscope.operators.ordering import global_positions, running_totals
from playerscope.operators.quantiles import approx_quantiles, exact_quantiles


@pytest.fixture
def skewed(spark):
    # Made-up keyed values for the test.
    rng = random.Random(7)
    # A third of the rows share one value, the rest are spread out.
    rows = [(i, 5.0 if i % 3 == 0 else float(rng.randint(0, 400)), "a" if i % 4 else "b") for i in range(3000)]
    return spark.createDataFrame(rows, "k long, v double, g string"), rows


@pytest.mark.parametrize("bands", [1, 3, 16])
def test_global_positions_match_sorted_order(skewed, bands):
    df, rows = skewed
    got = {r.k: r.position for r in global_positions(df, [F.col("v").desc(), F.col("k").asc()], bands=bands).collect()}
    expected = {k: i for i, (k, _, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


@pytest.mark.parametrize("bands", [1, 5])
def test_running_totals(skewed, bands):
    df, rows = skewed
    out = running_totals(df.select("k", "v"), [F.col("v").asc(), F.col("k").asc()], ["v"], bands=bands).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    before, acc = {}, 0.0
    for k, v, _ in ordered:
        before[k] = acc
        acc += v
    assert {r.k: r.v_before for r in out} == pytest.approx(before)


def test_exact_quantiles_match_numpy(skewed):
    df, rows = skewed
    probs = {"q33": 0.33, "q66": 0.66, "med": 0.5}
    r = exact_quantiles(df, "v", probs).first()
    vals = np.array([v for _, v, _ in rows])
    assert r.n == len(rows)
    for name, p in probs.items():
        assert r[name] == pytest.approx(np.quantile(vals, p))
    grouped = {x.g: x for x in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for _, v, gg in rows if gg == g])
        assert grouped[g].n == len(vals)
        for name, p in probs.items():
            assert grouped[g][name] == pytest.approx(np.quantile(vals, p))


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan"))], "k long, v double")
    r = exact_quantiles(df, "v", {"q": 0.5}).first()
    assert r.n == 0 and r.q is None


def test_approx_quantiles_stay_within_rank_error(skewed):
    df, rows = skewed
    vals = sorted(v for _, v, _ in rows)
    n = len(vals)
    r = approx_quantiles(df, "v", {"q33": 0.33, "q66": 0.66}).first()
    assert r.n == n
    for name, p in (("q33", 0.33), ("q66", 0.66)):
        target = (n - 1) * p
        lo, hi = vals.index(r[name]), n - 1 - vals[::-1].index(r[name])
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= -(-n // 100)


def test_banded_fallback_matches_numpy(skewed):
    from playerscope.operators.quantiles import _banded_quantiles
    df, rows = skewed
    r = _banded_quantiles(df, "v", {"q33": 0.33, "q66": 0.66}, []).first()
    vals = np.array([v for _, v, _ in rows])
    assert r.n == len(rows)
    assert (r.q33, r.q66) == (pytest.approx(np.quantile(vals, 0.33)), pytest.approx(np.quantile(vals, 0.66)))


def test_overall_quantiles_with_small_sketch(skewed):
    df, rows = skewed
    vals = np.array([v for _, v, _ in rows])
    found = exact_quantiles(df, "v", {"q33": 0.33, "q66": 0.66}, accuracy=50, held=10).first()
    assert found.n == len(rows)
    assert found.q33 == pytest.approx(np.quantile(vals, 0.33))
    assert found.q66 == pytest.approx(np.quantile(vals, 0.66))
