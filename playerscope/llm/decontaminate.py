"""Benchmark items in a corpus, found by pigeonhole edit matching.

An item is cut into one piece more than the edits allowed, so at least one piece
of every match is untouched. All pieces are searched at once, and the text
around a hit is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Item text searched in one pass. A larger benchmark takes several.
PASS_BYTES = 8_000_000


def normal_form(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces of near-equal length, with their offsets."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The fewest edits between ``item`` and any part of ``text``, and the
    first end of such a part."""
    place: dict[str, int] = {}
    for i, c in enumerate(item):
        place[c] = place.get(c, 0) | 1 << i
    ones, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = ones, 0, len(item)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        same = place.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (ones & ~(across | up)), up & across
        if more & last:
            edits += 1
        elif less & last:
            edits -= 1
        more, less = more << 1 & ones, less << 1 & ones
        up, down = less | (ones & ~(same | down | more)), more & (same | down)
        if edits < best[0]:
            best = (edits, end)
    return best


def _stands_alone(text: str, begin: int, end: int) -> bool:
    """Whether no letter or digit touches ``text[begin:end]``."""
    return not (text[max(0, begin - 1):begin].isalnum() or text[end:end + 1].isalnum())


def _search(shared, share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, found_at = shared.value, {}
        for k, (_, item) in enumerate(items):
            for offset, piece in pieces(item, int(share * len(item))):
                found_at.setdefault(piece, []).append((k, offset))
        search = ahocorasick.Automaton()
        for piece, places in found_at.items():
            search.add_word(piece, (len(piece), places))
        search.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = normal_form(text.as_py())
                hits: dict[int, set[int]] = {}
                exact: dict[int, int] = {}
                for end, (size, places) in search.iter(text):
                    for k, offset in places:
                        if int(share * len(items[k][1])):
                            hits.setdefault(k, set()).add(end + 1 - size - offset)
                        elif k not in exact and _stands_alone(text, end + 1 - size, end + 1):
                            exact[k] = end + 1
                rows += [(doc_id, items[k][0], 0, end, len(items[k][1])) for k, end in exact.items()]
                for k, begins in hits.items():
                    item_id, item = items[k]
                    edits = int(share * len(item))
                    spans: list[list[int]] = []
                    for begin in sorted(begins):
                        a, b = max(0, begin - edits), begin + len(item) + edits
                        if spans and a < spans[-1][1]:  # verified together
                            spans[-1][1] = b
                        else:
                            spans.append([a, b])
                    matches = []
                    for a, b in spans:
                        distance, end = best_match(item, text[a:b])
                        matches.append((distance, a + end))
                    distance, end = min(matches)
                    if distance <= edits:
                        rows.append((doc_id, item_id, distance, end, len(item)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(),
                                                                          pa.int64(), pa.int32()))],
                ["doc_id", "item_id", "edits", "end", "length"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.05,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items (item_id, text) that stand in the texts of ``docs`` with
    at most ``share`` of their characters edited.

    One row per text and item: doc_id, item_id, edits (the fewest), end (of
    that match, in characters of the text in lower case with single spaces) and
    length (of the item, likewise). Items too short for a single edit match
    only unedited and as whole words; empty items and null texts match
    nothing; a repeated row gives its matches again; a null doc_id
    or item_id is passed on; empty tables give an empty result. Other columns
    are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("item")), F.lit(0))).first()[0]
    passes = size // PASS_BYTES + 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    out = None
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).collect()
        own = [(r.item_id, t) for r in own if (t := normal_form(r.item))]
        found = texts.mapInArrow(_search(spark.sparkContext.broadcast(own), share),
                                 "doc_id long, item_id long, edits int, end long, length int")
        out = found if out is None else out.union(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows in which a benchmark item stands.

    That depends on a row's text alone, so null and repeated ids do no harm.
    Null texts stay, empty tables change nothing, and other columns are passed
    on.
    """
    key = F.xxhash64(docs[text_col])
    found = benchmark_matches(docs.select(key.alias("key"), docs[text_col].alias("text")), benchmark, share,
                              id_col="key", text_col="text")
    gone = found.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, key == gone["_gone"], "left_anti")
