"""Right-closed bins ``(lo, hi]`` and the report's segment definitions.

A bin specification compiles to one ``CASE`` expression. Values outside
every bin, nulls and NaN give null. Spark's ``Bucketizer`` is left-closed,
which is why the bins are written out here.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BinSpec:
    """Edges e0 < e1 < ... < ek and k labels; label i covers (e_i, e_{i+1}].

    The last edge may be ``math.inf``. ``include_lowest`` also puts a value
    equal to e0 into the first bin.
    """

    edges: tuple
    labels: tuple
    include_lowest: bool = False

    def __post_init__(self):
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("a bin specification needs one more edge than labels")

    def order(self, reverse: bool = False) -> tuple:
        return tuple(reversed(self.labels)) if reverse else self.labels


def bin_column(col: Column | str, spec: BinSpec) -> Column:
    """Label of the ``(lo, hi]`` bin holding each value, else null."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    expr = None
    for i, label in enumerate(spec.labels):
        lo, hi = spec.edges[i], spec.edges[i + 1]
        cond = (c >= F.lit(float(lo))) if (i == 0 and spec.include_lowest) else (c > F.lit(float(lo)))
        if not math.isinf(hi):
            cond = cond & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(~F.isnan(c), expr)


def value_band(col: Column | str, q33: Column, q66: Column,
               labels: tuple = ("Low", "Medium", "High")) -> Column:
    """Low/Medium/High on edges 0, q33, q66, open top; edges are columns so
    they can come from a scalar subquery. Equal edges leave Medium empty."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    return (F.when((c > 0) & (c <= q33), F.lit(labels[0]))
            .when((c > q33) & (c <= q66), F.lit(labels[1]))
            .when(c > q66, F.lit(labels[2])))


# The report's segment definitions: edges read as (lo, hi], with their labels.
SESSION_FREQUENCY = BinSpec((0, 3, 7, 11, math.inf), ("1-3", "4-7", "8-11", ">11"))
PAYMENT_FREQUENCY = BinSpec((0, 1, 2, 3, math.inf), ("1", "2", "3", ">3"))
RECENCY = BinSpec((-0.5, 21, 42, 63, 84, 105, math.inf),
                  ("0-21d", "22-42d", "43-63d", "64-84d", "84-105d", ">105d"))
SENIORITY = BinSpec((-0.5, 1, 3, 6, math.inf), ("0-1 years", "1-3 years", "4-6 years", ">6 years"))
PAYMENT_SENIORITY = BinSpec(SENIORITY.edges, SENIORITY.labels, include_lowest=True)
AGE = BinSpec((0, 18, 25, 32, 39, 48, math.inf),
              ("0-18yo", "19-25yo", "26-32yo", "33-39yo", "40-48yo", ">48yo"))
VALUE_BAND_LABELS = ("Low", "Medium", "High")
