"""Seeded stratified train/test split with exact part sizes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import percent
from ..session import written_once
from .ordering import global_positions

# Parts into which a range of hashes is cut per pass (a power of two), and the
# most rows of a class that are then sorted around its border.
STEP = 4096
BORDER_ROWS = 10_000


def class_quotas(class_counts: dict, test_share: float) -> dict:
    """Test rows per class: the part holds ceil(share * n) rows, split in
    proportion to the classes with largest remainders (ties by class)."""
    n = sum(class_counts.values())
    total = math.ceil(round(test_share * n, 9))
    exact = {c: total * k / n for c, k in class_counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c is not None, c))[:left]:
        quota[c] += 1
    return quota


def _border(rows: DataFrame, label: str, quota: dict) -> dict:
    """Per class: the range of hashes [low, high) in which its quota ends, and
    how many of the rows there still belong to it.

    The range starts as all hashes and is cut into STEP parts per pass, of which
    only the counts reach the driver, until no class has more than BORDER_ROWS
    rows there (or equal hashes alone are left)."""
    border = {c: (-2 ** 63, 2 ** 63, q) for c, q in quota.items()}
    width = 2 ** 64
    while width > 1:
        parts = min(STEP, width)
        width //= parts
        inside, part = F.lit(False), F.lit(None).cast("bigint")
        for c, (low, high, _) in border.items():
            own = F.col(label).eqNullSafe(F.lit(c)) & F.col("_hash").between(low, high - 1)
            inside = inside | own
            # Shifting first keeps the difference within 64 bits.
            bits = width.bit_length() - 1
            part = F.when(own, F.shiftright("_hash", bits) - F.lit(low >> bits)).otherwise(part)
        counts = {(r[0], r[1]): r[2] for r in rows.where(inside).groupBy(label, part.alias("_part")).count().collect()}
        most = 0
        for c, (low, _, left) in border.items():
            at = 0
            while at < parts - 1 and counts.get((c, at), 0) <= left:
                left -= counts.get((c, at), 0)
                at += 1
            border[c] = (low + at * width, low + (at + 1) * width, left)
            most = max(most, counts.get((c, at), 0))
        if most <= BORDER_ROWS:
            break
    return border


def stratified_split(df: DataFrame, label: str = "churn", key: str = "player_id", test_share: float = 0.3,
                     seed: int = 1, test_name: str = "test", train_name: str = "train") -> DataFrame:
    """``key`` and ``split`` for every row. Within each class rows are ordered
    by a seeded hash of the key, and the first quota rows form the test part,
    so the split depends only on the seed and the keys, never on
    partitioning.

    Only the few rows around the hash at which a class's quota ends are sorted;
    all others are below or above it. Counts per class and hash range are the
    only data brought to the driver."""
    # Every pass reads the keys: write the two columns once.
    rows = written_once(df.select(key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("_hash")))
    quota = class_quotas({r[0]: r[1] for r in rows.groupBy(label).count().collect()}, test_share)
    test, near, left = F.lit(False), F.lit(False), F.lit(0)
    for c, (low, high, rest) in _border(rows, label, quota).items():
        own = F.col(label).eqNullSafe(F.lit(c))
        test = test | (own & (F.col("_hash") < low))
        near = near | (own & F.col("_hash").between(low, high - 1))
        left = F.when(own, F.lit(rest)).otherwise(left)
    placed = global_positions(rows.where(near), [F.col(label).asc_nulls_first(), F.col("_hash").asc(),
                                                 F.col(key).asc()], "_pos")
    first = placed.groupBy(F.struct(label).alias("_class")).agg(F.min("_pos").alias("_first"))
    placed = placed.join(F.broadcast(first), F.struct(label).eqNullSafe(F.col("_class")))

    def part(chosen: Column) -> Column:
        return F.when(chosen, F.lit(test_name)).otherwise(F.lit(train_name)).alias("split")

    return rows.where(~near).select(key, part(test)).unionByName(
        placed.select(key, part(F.col("_pos") - F.col("_first") < left)))


def class_balance(df: DataFrame, split: str = "split", label: str = "churn") -> DataFrame:
    """Rows, positives and rounded positive percentage per split."""
    agg = df.groupBy(split).agg(F.count(F.lit(1)).alias("players"),
                                F.sum(label).cast("bigint").alias("churners"))
    return agg.withColumn("churn_pct", percent("churners", "players"))
