"""Exact and approximate quantiles at scale.

Exact quantiles interpolate linearly between order statistics:
h = (n - 1) p, q = x[floor h] + (h - floor h) (x[ceil h] - x[floor h]).

Neither way buffers every value of a group in one task, as an exact
``percentile`` aggregate does. Over all rows, the order statistics are selected
by narrowing down where they can lie. Within groups, values are first counted per
distinct value (partial aggregation absorbs heavy ties), then a banded running
count gives each distinct value its range of positions, and one grouped
aggregate picks the two order statistics each probability needs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from .ordering import running_totals


# Relative rank accuracy of the sketches that narrow a search, and the most
# values that one search brings to the driver.
SKETCH_ACCURACY = 10_000
HELD_VALUES = 100_000


def _order_statistics(values: DataFrame, ranks: set[int], n: int, accuracy: int, held: int) -> dict[int, float]:
    """The value at each of ``ranks`` (from 0) of column _v, which has ``n``
    values and no nulls.

    Each rank is sought in an open interval. A sketch of the values in it gives
    two values around the rank, and an exact count tells whether the rank is at
    one of them, between them or, if need be, beyond. That is repeated until at
    most ``held`` values are left to look through, so neither a task nor the
    driver ever holds more than a sketch or that many values.
    """
    found: dict[int, float] = {}
    # For each rank: the interval (None: no bound), the values up to it, and
    # those in it.
    search: dict[int, tuple] = {t: (None, None, 0, n) for t in ranks}
    v = F.col("_v")

    def within(low: float | None, high: float | None) -> Column:
        return (F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high)

    while search:
        if sum({x[:2]: x[3] for x in search.values()}.values()) <= held:
            inside = F.lit(False)
            for low, high, _, _ in search.values():
                inside |= within(low, high)
            rows = sorted((r["_v"], r["count"]) for r in values.where(inside).groupBy("_v").count().collect())
            for t, (low, high, below, _) in search.items():
                for value, count in rows:
                    if (low is None or value > low) and (high is None or value < high):
                        below += count
                        if t < below:
                            found[t] = value
                            break
            return found
        order = list(search)
        margin = 2.0 / accuracy
        sketch = values.agg(*(F.percentile_approx(
            F.when(within(low, high), v), [max(0.0, (t - below) / size - margin), min(1.0, (t - below + 1) / size + margin)],
            accuracy) for t in order for low, high, below, size in [search[t]])).first()
        counts = values.agg(*(F.count_if(test) for t, (a, b) in zip(order, sketch) for low, high, *_ in [search[t]]
                              for test in (within(low, high) & (v < a), v == a, (v > a) & (v < b), (v == b) & F.lit(a < b))
                              )).first()
        for i, (t, (a, b)) in enumerate(zip(order, sketch)):
            low, high, below, size = search.pop(t)
            before, at_a, between, at_b = counts[4 * i:4 * i + 4]
            after = size - before - at_a - between - at_b
            for value, lowest, highest, count in ((None, low, a, before), (a, a, a, at_a), (None, a, b, between),
                                                  (b, b, b, at_b), (None, b, high, after)):
                if t < below + count:
                    if value is None:
                        search[t] = (lowest, highest, below, count)
                    else:
                        found[t] = value
                    break
                below += count
    return found


def exact_quantiles(df: DataFrame, value: str | Column, probs: dict[str, float], by: list[str] | None = None,
                    accuracy: int = SKETCH_ACCURACY, held: int = HELD_VALUES) -> DataFrame:
    """Per group of ``by`` (or overall): ``n`` and one column per entry of
    ``probs`` (name -> probability). Nulls and NaN are left out; with no
    values the group is absent (overall: n = 0 and null quantiles).

    Overall quantiles select their order statistics by narrowing
    (:func:`_order_statistics`, within the bounds ``accuracy`` and ``held``) and
    return a one-row table; grouped ones use banded running counts."""
    keys = list(by or [])
    if keys:
        return _banded_quantiles(df, value, probs, keys)
    values = df.select(nan_to_null(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n = values.count()
    places = {name: (n - 1) * p for name, p in probs.items()} if n else {}
    at = _order_statistics(values, {f(h) for h in places.values() for f in (math.floor, math.ceil)}, n, accuracy, held)
    row = [n]
    for name in probs:
        h = places.get(name)
        low, high = (at[math.floor(h)], at[math.ceil(h)]) if n else (None, None)
        row.append(None if h is None else low if low == high else low + (h - math.floor(h)) * (high - low))
    return df.sparkSession.createDataFrame([tuple(row)], "n bigint, " + ", ".join(f"{name} double" for name in probs))


def _banded_quantiles(df: DataFrame, value: str | Column, probs: dict[str, float], keys: list[str]) -> DataFrame:
    """Exact quantiles from banded running counts over distinct values."""
    v = nan_to_null(value).cast("double")
    values = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counts, [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()], ["_c"])
    if keys:
        groups = ranked.groupBy(*keys).agg(F.min("_c_before").alias("_start"), F.sum("_c").alias("_n"))
        joined = ranked.join(groups, keys)
    else:
        # One group: it starts at 0 and its size is a scalar subquery.
        joined = ranked.withColumns({"_start": F.lit(0).cast("bigint"),
                                     "_n": counts.select(F.sum("_c")).scalar()})
    first = F.col("_c_before") - F.col("_start")
    last = first + F.col("_c")
    aggs = []
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        joined = joined.withColumns({
            f"_lo_{name}": F.when((first <= lo) & (lo < last), F.col("_v")),
            f"_hi_{name}": F.when((first <= hi) & (hi < last), F.col("_v")),
            f"_f_{name}": h - lo,
        })
        aggs += [F.max(f"_lo_{name}").alias(f"_lo_{name}"), F.max(f"_hi_{name}").alias(f"_hi_{name}"),
                 F.max(f"_f_{name}").alias(f"_f_{name}")]
    # Without keys the global aggregate yields one row even over no values.
    picked = joined.groupBy(*keys).agg(F.max("_n").alias("n"), *aggs)
    return picked.select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *[
        (F.col(f"_lo_{name}") + F.col(f"_f_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")))
        .alias(name) for name in probs])


def approx_quantiles(df: DataFrame, value: str | Column, probs: dict[str, float],
                     by: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Like :func:`exact_quantiles` from a bounded-memory sketch: each result
    is one of the values, within about n / ``accuracy`` ranks of the exact
    position. ``n`` stays exact."""
    keys = list(by or [])
    v = nan_to_null(value).cast("double")
    values = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    names = list(probs)
    agg = (values.groupBy(*keys) if keys else values.groupBy()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [float(probs[k]) for k in names], accuracy).alias("_q"))
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
