"""Numeric helpers that keep Spark and SQL engines in agreement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN compares above every number and poisons averages; treat it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round a double half-to-even at ``places`` decimals.

    Scaling then ``rint`` rounds the binary value the same way DuckDB's
    ``round_even`` and numpy do; ``round``/``bround`` on doubles differ on
    near-ties such as 0.145.
    """
    c = F.col(col) if isinstance(col, str) else col
    m = float(10 ** places)
    return F.rint(c.cast("double") * F.lit(m)) / F.lit(m)


def percent(part: Column | str, whole: Column | str, places: int | None = 2) -> Column:
    """100 * part / whole, null when whole is 0 or null, optionally rounded."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    value = F.try_divide(p.cast("double") * F.lit(100.0), w.cast("double"))
    return round_half_even(value, places) if places is not None else value


def percent_label(col: Column | str, places: int = 1) -> Column:
    """A percentage as display text, e.g. 12.3%, rounded half-even."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{places}f%%", round_half_even(c, places)))
