"""Shards of near-equal bytes from sampled splitters.

Documents are ordered by a hash of their text, so that equal texts stay
together. A size-weighted sample of the keys gives quantile boundaries; the
documents are partitioned into the ranges between them, ranges that turn out
overfull (one text with very many copies, say) are subdivided, and the
ranges fill the shards, largest first.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerscope.session import written_once

# Ranges per shard: shards differ by less than the smallest of these.
RANGES_PER_SHARD = 64
# Sampled keys per range, from which the boundaries are taken.
SAMPLES_PER_RANGE = 12
# Rows numbered by one task.
ROWS_PER_CELL = 500_000
# Ranges are looked up by the leading bits of the key.
_SLOT_BITS = 12


def _slot(key: Column) -> Column:
    """The leading bits of a signed key, in key order from 0."""
    return F.shiftright(key, 64 - _SLOT_BITS) + (1 << (_SLOT_BITS - 1))


def _splitters(keyed: DataFrame, total: int, n_ranges: int) -> DataFrame:
    """Ranges [lo, next lo) holding about equal bytes each, one row for every
    slot they touch: slot, range_id, lo, hi (null: no upper end).

    A key is drawn with a chance in proportion to its size. The sample has
    about SAMPLES_PER_RANGE keys for each range, whatever the input."""
    step = max(1, total // (n_ranges * SAMPLES_PER_RANGE))
    drawn = keyed.where(F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(step)) < F.col("size"))
    bounds = (drawn.select("key", F.ntile(n_ranges).over(Window.orderBy("key")).alias("tile"))
              .groupBy("tile").agg(F.min("key").alias("lo"))
              .where(F.col("tile") > 1).select("lo")
              .union(keyed.sparkSession.range(1).select(F.lit(-2**63).cast("long").alias("lo"))).distinct())
    by_lo = Window.orderBy("lo")
    return (bounds.select(F.row_number().over(by_lo).alias("range_id"), "lo", F.lead("lo").over(by_lo).alias("hi"))
            .withColumn("slot", F.explode(F.sequence(
                _slot(F.col("lo")), F.coalesce(_slot(F.col("hi")), F.lit((1 << _SLOT_BITS) - 1).cast("long"))))))


def _fill(pieces: list[tuple[int, int, int]], n_shards: int) -> list[tuple[int, int, int]]:
    """(range, piece, shard) with every (range, piece, size), largest first,
    put into the shard that is emptiest by then."""
    shards = [(0, shard) for shard in range(n_shards)]
    placed = []
    for range_id, piece, size in sorted(pieces, key=lambda p: (-p[2], p)):
        filled, shard = heapq.heappop(shards)
        heapq.heappush(shards, (filled + size, shard))
        placed.append((range_id, piece, shard))
    return placed


def shard_by_bytes(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row of ``docs`` to one of ``n_shards`` shards of near-equal bytes.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (from 0) and slot (0, 1, ... within the shard). Equal texts share a shard
    unless they alone hold more than a whole one. A null text
    counts as an empty one, repeated rows and rows with a null doc_id are
    placed like any other, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = written_once(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-keys")
    total, n_rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_ranges = n_shards * RANGES_PER_SHARD
    target = max(1, math.ceil(total / n_ranges))
    overfull = target * RANGES_PER_SHARD // 4

    ranges = _splitters(keyed, total, n_ranges)
    key = F.col("key")
    ranged = written_once(
        keyed.withColumn("slot", _slot(key)).join(F.broadcast(ranges), "slot")
        .where((key >= F.col("lo")) & (F.col("hi").isNull() | (key < F.col("hi"))))
        .drop("slot", "lo", "hi"), "shard-ranges")

    # Ranges that hold over a quarter of a shard are cut into pieces by their
    # keys. Only a text that alone fills a whole shard is spread by a hash of the id.
    filled = ranged.groupBy("range_id").agg(F.sum("size").alias("range_size"))
    pieces = filled.select("range_id", F.when(F.col("range_size") > overfull,
                                              F.ceil(F.col("range_size") / target)).otherwise(1).alias("n_pieces"))
    # Fewer such texts than shards.
    large = (ranged.join(F.broadcast(pieces.where("n_pieces > 1").select("range_id")), "range_id", "left_semi")
             .groupBy("key").agg(F.sum("size").alias("key_size")).where(F.col("key_size") > target * RANGES_PER_SHARD)
             .select("key", F.lit(True).alias("spread")))
    # Tasks number at most about ROWS_PER_CELL rows each.
    cells = max(1, n_rows // (n_ranges * ROWS_PER_CELL))
    placed = (ranged.join(F.broadcast(pieces), "range_id").join(F.broadcast(large), "key", "left")
              .withColumn("piece", F.pmod(F.when(F.col("spread"), F.xxhash64("doc_id", F.lit("piece")))
                                          .otherwise(F.xxhash64("key", F.lit("piece"))), F.col("n_pieces")))
              .withColumn("cell", F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(cells)))
              .drop("n_pieces", "spread"))
    # At most two pieces per range on average, so a few thousand rows.
    sizes = placed.groupBy("range_id", "piece").agg(F.sum("size").alias("size")).collect()
    shards = docs.sparkSession.createDataFrame(
        _fill([(r.range_id, r.piece, r["size"]) for r in sizes], n_shards), "range_id int, piece long, shard int")

    counts = placed.groupBy("range_id", "piece", "cell").agg(F.count("*").alias("n_cell"))
    in_shard = (Window.partitionBy("shard").orderBy("range_id", "piece", "cell")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.join(F.broadcast(shards), ["range_id", "piece"]).select(
        "range_id", "piece", "cell", "shard",
        F.coalesce(F.sum("n_cell").over(in_shard), F.lit(0)).alias("first_slot"))
    in_cell = Window.partitionBy("range_id", "piece", "cell").orderBy("key", "doc_id", "size", "text_crc32")
    return (placed.withColumn("nth", F.row_number().over(in_cell))
            .join(offsets, ["range_id", "piece", "cell"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("nth") - 1).cast("long").alias("slot")))
