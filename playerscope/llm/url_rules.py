"""URL filter rules by a sort-merge range join.

A host is written backwards by its labels ("net.example.www."), so that a rule
for a host and its subdomains covers one interval of the sorted keys. Addresses
and rules are dealt by key ranges and sorted; a sweep over each range keeps a
stack of the rules whose intervals are open, the innermost last.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerscope.llm.common import ascii_lower
from playerscope.session import default_partitions

# Keys sampled for each range.
SAMPLES_PER_RANGE = 40
_LAST = "\U0010FFFF"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ranges(bounds: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that adds the ranges a key interval touches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows, highs = batch["key"].to_pylist(), batch["until"].to_pylist()
            touched = [list(range(bisect_right(bounds, a), bisect_right(bounds, b or a) + 1))
                       for a, b in zip(lows, highs)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(touched, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "ranges"])
    return run


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and key, rules before addresses of the same key."""
    stack: list[tuple[str, str, str, str]] = []  # key, path, rule, verdict
    now = None
    for batch in batches:
        out = []
        names = ("range", "key", "is_url", "page_id", "host", "path", "rule", "verdict")
        for at, key, is_url, page_id, host, path, rule, verdict in zip(*(batch[n].to_pylist() for n in names)):
            if at != now:
                stack, now = [], at
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                stack.append((key, path, rule, verdict))
                continue
            fits = [r for r in stack if path.startswith(r[1])]
            _, _, rule, verdict = max(fits, key=lambda r: len(r[2])) if fits else (None, None, None, None)
            out.append((page_id, host, path, rule, verdict))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], pa.int64() if i == 0 else pa.string()) for i in range(5)],
            ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url).

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains if the address's path starts with the rule's; of several, the
    one with the longest host and path wins, and ``default`` holds without
    one. Columns: page_id, host, path, rule (host and path; null without one)
    and verdict. A null url or one without ``://`` has an empty host and path.
    Repeated rows are judged alike, a null page_id is passed on, rules with a
    null are ignored, and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    # The id's hash after the key cuts a host with very many pages into ranges.
    urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"),
        F.concat(_key(host), F.lit("\x01"), F.hex(F.xxhash64("page_id", "url"))).alias("key"),
        F.lit(None).cast("string").alias("until"), F.lit(True).alias("is_url"),
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    given = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.lit(None).cast("long").alias("page_id"), "host", "path", _key(F.col("host")).alias("key"),
        F.concat(_key(F.col("host")), F.lit(_LAST)).alias("until"), F.lit(False).alias("is_url"),
        F.concat("host", "path").alias("rule"), "verdict")

    # As many ranges as shuffle partitions, with bounds from a sample of keys.
    n_ranges = default_partitions(spark)
    n = urls.count()
    wanted = n_ranges * SAMPLES_PER_RANGE
    keys = sorted(r.key for r in urls.where(F.pmod(F.xxhash64("key"), F.lit(max(1, n // wanted))) == 0)
                  .select("key").collect())
    bounds = sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)}) if keys else []
    schema = ("page_id long, host string, path string, key string, until string, is_url boolean, rule string, "
              "verdict string, ranges array<int>")
    dealt = (urls.union(given).mapInArrow(_ranges(bounds), schema)
             .withColumn("range", F.explode("ranges")).drop("ranges", "until"))
    swept = (dealt.repartitionByRange(n_ranges, "range").sortWithinPartitions("range", "key", "is_url")
             .mapInArrow(_sweep, "page_id long, host string, path string, rule string, verdict string"))
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
