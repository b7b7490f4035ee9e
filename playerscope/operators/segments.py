"""Segments of the session and payment bases.

Frequency, recency, seniority and age are fixed right-closed bins; the value
band cuts total duration or spend at its own 0.33 and 0.66 quantiles. The
two quantile edges enter the plan as scalar subqueries, so the band is one
projection over the base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bins, labels
from ..session import written_once
from .quantiles import approx_quantiles, exact_quantiles

BAND_PROBS = {"q33": 0.33, "q66": 0.66}


def band_edges(base: DataFrame, value: str, exact: bool = True) -> DataFrame:
    """One row: n, q33 and q66 of ``value`` over the base."""
    fn = exact_quantiles if exact else approx_quantiles
    return fn(base, value, BAND_PROBS)


def _materialized(base: DataFrame, column: str) -> DataFrame:
    """The base's value column written once to the shared folder, so the
    passes over it do not recompute the event aggregation."""
    return written_once(base.select(column))


def value_quantiles(session_base: DataFrame, payment_base: DataFrame, exact: bool = True) -> DataFrame:
    """Rows 'duration' (total session duration) and 'spend' (total spend)
    with the value count and both band edges."""
    if exact:
        session_base = _materialized(session_base, "total_duration")
        payment_base = _materialized(payment_base, "spend")
    parts = [band_edges(session_base, "total_duration", exact).select(F.lit("duration").alias("measure"), "*"),
             band_edges(payment_base, "spend", exact).select(F.lit("spend").alias("measure"), "*")]
    return parts[0].unionByName(parts[1])


def _decoded(base: DataFrame) -> dict:
    return {
        "gender_label": labels.recode("gender", labels.GENDER_LABELS),
        "player_type_label": labels.recode("player_type", labels.PLAYER_TYPE_LABELS),
        "income_label": labels.recode("income", labels.INCOME_LABELS),
    }


def _segment(base: DataFrame, value: str, band_name: str, frequency: bins.BinSpec,
             seniority: bins.BinSpec, exact: bool, keep: tuple, band: bool) -> DataFrame:
    bands = []
    if band:
        # The base is read by the edge passes and by the projection: write it
        # once instead of aggregating the events again for each read.
        base = written_once(base)
        edges = band_edges(base, value, exact).select(F.struct("q33", "q66").alias("e")).scalar()
        bands = [bins.value_band(value, edges.getField("q33"), edges.getField("q66")).alias(band_name)]
    return base.select(
        "player_id", *keep,
        bins.bin_column("frequency", frequency).alias("frequency_segment"),
        bins.bin_column("recency_days", bins.RECENCY).alias("recency_segment"),
        bins.bin_column("tenure_years", seniority).alias("seniority_segment"),
        bins.bin_column("age", bins.AGE).alias("age_segment"),
        *bands,
        *[expr.alias(name) for name, expr in _decoded(base).items()],
    )


def session_segments(session_base: DataFrame, exact: bool = True, keep: tuple = (),
                     band: bool = True) -> DataFrame:
    """Frequency, recency, seniority, age and duration segments and decoded
    attributes for every row of the session base; ``keep`` passes base
    columns through. Without ``band`` the duration band, whose edges take
    passes of their own, is left out."""
    return _segment(session_base, "total_duration", "duration_band", bins.SESSION_FREQUENCY,
                    bins.SENIORITY, exact, keep, band)


def payment_segments(payment_base: DataFrame, exact: bool = True, keep: tuple = (),
                     band: bool = True) -> DataFrame:
    """As :func:`session_segments` for the payment base, with payment
    frequency bins, an inclusive lowest seniority edge and a spend band."""
    return _segment(payment_base, "spend", "spend_band", bins.PAYMENT_FREQUENCY,
                    bins.PAYMENT_SENIORITY, exact, keep, band)
