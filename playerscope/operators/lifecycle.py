"""Segment distributions and frequency x recency lifecycle grids.

Both bases are stacked into one long table tagged with ``base``, so each
report is a single grouped aggregate (partial on the map side, then a
shuffle of at most one row per group and task). Shares and cell totals are
windows over those small aggregates, never over player-grain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bins, labels
from ..functions.numeric import percent
from .segments import payment_segments, session_segments

SEGMENT_COLUMNS = ["frequency_segment", "recency_segment", "seniority_segment", "age_segment",
                   "gender_label", "player_type_label", "income_label"]

# Distributions the report shows, per base.
COUNT_DIMENSIONS = {
    "session": ["frequency_segment", "recency_segment", "seniority_segment"],
    "payment": ["frequency_segment", "recency_segment", "seniority_segment", "frequency"],
}
SHARE_DIMENSIONS = {
    "session": ["frequency_segment", "recency_segment", "gender_label", "age_segment", "income_label",
                "seniority_segment", "duration_band"],
    "payment": ["frequency", "recency_segment", "age_segment", "gender_label", "seniority_segment",
                "spend_band", "income_label"],
}


def segmented_bases(session_base: DataFrame, payment_base: DataFrame, exact: bool = True,
                    bands: bool = True) -> DataFrame:
    """Both segmented bases in one table: ``base`` is 'session' or
    'payment'; ``frequency`` is the raw count as text; each base keeps its
    own value band column (the other is null; without ``bands`` both are)."""
    none = F.lit(None).cast("string")
    s = session_segments(session_base, exact, keep=("frequency",), band=bands).select(
        F.lit("session").alias("base"), "player_id", F.col("frequency").cast("string").alias("frequency"),
        *SEGMENT_COLUMNS, F.col("duration_band") if bands else none.alias("duration_band"), none.alias("spend_band"))
    p = payment_segments(payment_base, exact, keep=("frequency",), band=bands).select(
        F.lit("payment").alias("base"), "player_id", F.col("frequency").cast("string").alias("frequency"),
        *SEGMENT_COLUMNS, none.alias("duration_band"), F.col("spend_band") if bands else none.alias("spend_band"))
    return s.unionByName(p)


def _long_form(segmented: DataFrame, dimensions: dict) -> DataFrame:
    """One row per (base row, dimension) with the dimension's value; only the
    dimensions listed for each base, non-null values only."""
    all_dims = sorted({d for dims in dimensions.values() for d in dims})
    stacked = segmented.unpivot(["base"], all_dims, "dimension", "value")
    wanted = F.lit(False)
    for base, dims in dimensions.items():
        wanted = wanted | ((F.col("base") == base) & F.col("dimension").isin(dims))
    return stacked.where(wanted & F.col("value").isNotNull())


def segment_counts(segmented: DataFrame, dimensions: dict = COUNT_DIMENSIONS) -> DataFrame:
    """Players per base, dimension and non-null value."""
    return (_long_form(segmented, dimensions).groupBy("base", "dimension", "value")
            .agg(F.count(F.lit(1)).alias("players")))


def segment_shares(segmented: DataFrame, dimensions: dict = SHARE_DIMENSIONS) -> DataFrame:
    """Each value's percentage of the base's players with a value in that
    dimension, rounded half-even to 2 places."""
    counts = segment_counts(segmented, dimensions)
    total = F.sum("players").over(Window.partitionBy("base", "dimension"))
    return counts.withColumn("share_pct", percent(F.col("players"), total))


def seniority_by_type(segmented: DataFrame) -> DataFrame:
    """Players per observed seniority segment and player type, per base."""
    return _grid(segmented, ["seniority_segment", "player_type_label"])


def _grid(segmented: DataFrame, keys: list[str]) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return segmented.where(present).groupBy("base", *keys).agg(F.count(F.lit(1)).alias("players"))


CELL = ["frequency_segment", "recency_segment"]


def lifecycle_grid(segmented: DataFrame) -> DataFrame:
    """Players per observed frequency x recency cell of each base, with the
    reversed display rank of both axes (1 = highest frequency / longest
    recency)."""
    grid = _grid(segmented, CELL)
    freq_rank = F.when(F.col("base") == "session",
                       labels.category_rank("frequency_segment", bins.SESSION_FREQUENCY.labels, reverse=True)
                       ).otherwise(labels.category_rank("frequency_segment", bins.PAYMENT_FREQUENCY.labels,
                                                        reverse=True))
    return grid.select("base", *CELL, freq_rank.alias("frequency_rank"),
                       labels.category_rank("recency_segment", bins.RECENCY.labels, reverse=True)
                       .alias("recency_rank"), "players")


def lifecycle_grid_by(segmented: DataFrame, *dims: str) -> DataFrame:
    """The lifecycle grid split by one or more further non-null dimensions."""
    return _grid(segmented, CELL + list(dims))


def lifecycle_grid_mix(segmented: DataFrame, dim: str) -> DataFrame:
    """Percentage mix of ``dim`` within each lifecycle cell of each base."""
    grid = lifecycle_grid_by(segmented, dim)
    cell_total = F.sum("players").over(Window.partitionBy("base", *CELL))
    return (grid.withColumn("cell_players", cell_total.cast("bigint"))
            .withColumn("share_pct", percent("players", "cell_players")))


def payment_grid_by_type_income(payment_segmented: DataFrame) -> DataFrame:
    """Payment lifecycle grid split by player type and income, as counts."""
    keys = CELL + ["player_type_label", "income_label"]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return payment_segmented.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("players"))
