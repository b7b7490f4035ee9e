"""Exact deduplication through an extendible-hash index on shared files.

Every distinct text has one index entry. A directory of hash prefixes maps
entries to buckets; it starts with one bit and doubles while a bucket is
overfull. Texts that share a hash are chained in their bucket and told apart
by their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerscope.llm.common import ascii_lower, join_heavy_apart
from playerscope.session import scratch_folder, written_once

# The directory never has more buckets than about twice this, whatever the
# number of texts: the bucket capacity grows instead.
MAX_BUCKETS = 4096


@dataclass(frozen=True)
class TextIndex:
    """An index written to ``folder``: ``entries`` has one row per distinct
    text, filed under ``bucket``; ``directory`` one row per bucket."""
    folder: str
    entries: DataFrame
    directory: DataFrame


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once with a number of its own for every row, _row."""
    return written_once(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def _keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    row = F.col("_row") if "_row" in docs.columns else F.lit(None).cast("long")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), row.alias("row"), text.alias("norm")).select(
        "doc_id", "row", "norm", F.xxhash64("norm").alias("hash"))


def _slot(hash_: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a hash."""
    return F.shiftrightunsigned(hash_, 64 - depth)


def _directory(entries: DataFrame, capacity: int) -> list[tuple[int, int, int]]:
    """(depth, slot, entries) of every bucket. A bucket with more entries
    than ``capacity`` is split by one more bit of the hash until it fits or
    all its entries share one hash."""
    buckets, depth, open_slots = [], 1, None
    while open_slots is None or open_slots:
        rows = entries
        if open_slots is not None:
            rows = rows.where(_slot(F.col("hash"), depth - 1).isin(open_slots))
        counts = rows.groupBy(_slot(F.col("hash"), depth).alias("slot")).agg(
            F.count("*").alias("n"), (F.min("hash") < F.max("hash")).alias("splits")).collect()
        open_slots = [r.slot for r in counts if r.n > capacity and r.splits and depth < 63]
        buckets += [(depth, r.slot, r.n) for r in counts if r.slot not in open_slots]
        depth += 1
    return buckets


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_capacity: int = 100_000) -> TextIndex:
    """Write the index of the texts of ``docs`` below the shared folder.

    The directory is made from the hashes alone. Then every text is filed
    under its bucket, where equal texts are found by their hash and bytes.
    Copies are combined on the map side before the shuffle, so a text held by
    a third of all rows reaches its owner task once per map task.
    """
    spark: SparkSession = docs.sparkSession
    folder = scratch_folder(spark, "text-index")
    keys = _keys(docs, id_col, text_col)
    hashes = written_once(keys.select("hash").distinct(), "text-hashes")
    buckets = _directory(hashes, max(min_capacity, hashes.count() // MAX_BUCKETS))
    directory = spark.createDataFrame(
        [(i, depth, slot, n) for i, (depth, slot, n) in enumerate(buckets)],
        "bucket int, depth int, slot long, n_entries long")
    # A text belongs to the one bucket whose slot leads its hash.
    by_depth = F.array(*(F.struct(F.lit(d).alias("depth"), _slot(F.col("hash"), d).alias("slot"))
                         for d in sorted({b[0] for b in buckets} or {1})))
    entries = (keys.withColumn("at", F.explode(by_depth)).select("*", "at.*").drop("at")
               .join(F.broadcast(directory.drop("n_entries")), ["depth", "slot"])
               .groupBy("bucket", "hash", "norm")
               .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
               .select("bucket", "hash", F.sha2("norm", 256).alias("sha"), F.col("keep.doc_id").alias("keep_id"),
                       F.col("keep.row").alias("keep_row"), "group_size"))
    if not buckets:
        return TextIndex(folder, entries, directory)
    (entries.repartition("bucket").sortWithinPartitions("bucket", "hash", "sha")
     .write.partitionBy("bucket").parquet(f"{folder}/buckets"))
    return TextIndex(folder, spark.read.parquet(f"{folder}/buckets"), directory)


def _grouped(numbered: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns of :func:`duplicate_groups` and row, the row's number."""
    index = build_index(numbered, id_col, text_col)
    n_rows = index.entries.agg(F.sum("group_size")).first()[0] or 0
    entries = index.entries.select("sha", "hash", "keep_id", "keep_row", "group_size")
    rows = _keys(numbered, id_col, text_col).select("doc_id", "row", F.sha2("norm", 256).alias("sha"), "hash")
    found = join_heavy_apart(rows, entries, ["sha", "hash"], F.col("group_size") > max(1000, n_rows // 1000),
                             spread="row")
    return found.select("row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                        F.col("sha").alias("text_sha256"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it is in.

    Texts are equal when identical after lower-casing A-Z. Columns: doc_id,
    keep_id (largest doc_id of the group), group_size, kept, text_sha256
    (of the lower-cased text). A null text counts as empty. Exactly one row of
    each group is kept: one with the largest doc_id, or with a null one if the
    group has no other. An empty table gives an empty result; other columns of
    ``docs`` are not read.
    """
    return _grouped(_numbered(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))),
                    "doc_id", "text").drop("row")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of :func:`duplicate_groups`, with all the columns
    of ``docs``."""
    # The columns travel as one, so that none of their names can clash.
    numbered = _numbered(docs.select(F.struct("*").alias("doc")))
    keys = numbered.select(F.col("doc")[id_col].alias("doc_id"), F.col("doc")[text_col].alias("text"), "_row")
    kept = _grouped(keys, "doc_id", "text").where("kept").select("row")
    return numbered.join(kept, F.col("_row") == F.col("row"), "left_semi").select("doc.*")
