"""Global order without a single-task window.

A window with no partition key sends every row to one task. These helpers
range-partition the rows into ordered bands instead, work inside each band
in parallel, and add per-band offsets computed from a table with one row per
band (bounded by the band count, so it is safe to broadcast).

The order must be total (end it with a unique key) so that ties split
across bands. The range bounds come from sampling, and two scans of the
same range shuffle may sample differently, so the banded rows are
written once (a Parquet table below the shared checkpoint folder) and both
the band sizes and the rows are read from that one copy; a lost executor
then re-reads the table instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_partitions, written_once

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     bands: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order``.

    One range shuffle places contiguous key ranges in ordered partitions;
    after a sort inside each partition the row id encodes (band, index in
    band), and the band sizes give each band's starting offset.
    """
    n = bands or default_partitions(df.sparkSession)
    ranked = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id()))
    ranked = written_once(ranked.withColumns({
        "_band": F.shiftright("_rid", _LOCAL_BITS),
        "_local": F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }))
    sizes = ranked.groupBy("_band").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_band", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), "_band")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_rid", "_band", "_local", "_offset"))


def running_totals(df: DataFrame, order: list[Column], values: list[str], suffix: str = "_before",
                   bands: int | None = None) -> DataFrame:
    """Add ``<value><suffix>``: the sum of each value over all rows strictly
    before this one in ``order`` (0 for the first row).

    Rows are range-partitioned into ordered bands; a window inside each band
    gives the local running sum and a per-band total table gives the offset.
    """
    n = bands or default_partitions(df.sparkSession)
    banded = written_once(df.repartitionByRange(n, *order).withColumn("_band", F.spark_partition_id()))
    totals = banded.groupBy("_band").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before_band = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_band", *[F.coalesce(F.sum(f"_t_{v}").over(before_band), F.lit(0))
                                       .alias(f"_o_{v}") for v in values])
    in_band = Window.partitionBy("_band").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = banded.withColumns({f"_l_{v}": F.coalesce(F.sum(v).over(in_band), F.lit(0)) for v in values})
    out = local.join(F.broadcast(offsets), "_band")
    out = out.withColumns({f"{v}{suffix}": F.col(f"_o_{v}") + F.col(f"_l_{v}") for v in values})
    return out.drop("_band", *[f"_l_{v}" for v in values], *[f"_o_{v}" for v in values])
