"""Removal of passages that occur more than once, by level-wise doubling.

A window of words can only be repeated if the shorter windows inside it are.
So short windows are compared first, and only where they are repeated are
windows of twice the length formed and compared, up to the wanted length. At
the first level it is enough to compare one short window out of each long
one, provided that equal long windows choose the same: the one with the
smallest hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerscope.llm.hashing import Words, batch_words, mix, windows, within

# Windows below this many words repeat by chance too often to be compared.
SHORTEST = 16


def ladder(length: int) -> list[int]:
    """Window lengths from short to ``length``, each at most twice the last."""
    out = [length]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _chosen(words: Words, short: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows of ``length`` words, the start of the short window
    that each chooses, and the hashes of all short windows."""
    hashes = windows(words.hashes, short)
    starts = within(words.first, length)
    if not len(starts):
        return starts, starts, hashes
    inside = np.lib.stride_tricks.sliding_window_view(hashes, length - short + 1)
    return starts, starts + inside.argmin(axis=1)[starts], hashes


def _rows(hashes: np.ndarray, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Windows to compare with those of other tasks. Of windows that already
    repeat here, one stands for all; the others need no comparison and get a
    hash of their own, so a very frequent passage meets nowhere in full."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(ranked), bool)
    again[order[1:]] = same
    repeated = again.copy()
    repeated[order[:-1]] |= same
    own = mix(keys.view(np.uint64) + at.astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(again, own, hashes).view(np.int64)), pa.array(keys), pa.array(at.astype(np.int32)),
         pa.array(repeated)], ["hash", "key", "at", "repeated"])


def _compare(levels: list[int], level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from texts, with the starts that survived the level
    before, to the windows to compare at this level."""
    length = levels[level]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for k, words in batch_words(batch["text"]):
                n = len(words.first) - 1
                if level == 0 and len(levels) > 1:
                    _, chosen, hashes = _chosen(words, length, levels[1])
                    at = np.unique(chosen)
                elif level == 0:
                    at, hashes = within(words.first, length), windows(words.hashes, length)
                else:
                    lists = batch["found"].slice(k, n)
                    per_text = np.asarray(lists.value_lengths().fill_null(0))
                    if not per_text.any():
                        continue
                    found = np.zeros(int(words.first[-1]) + 1, bool)
                    found[np.asarray(lists.flatten()) + np.repeat(words.first[:-1], per_text)] = True
                    if level == 1:
                        starts, chosen, _ = _chosen(words, levels[0], length)
                        at = starts[found[chosen]]
                    else:
                        starts = within(words.first, length)
                        at = starts[found[starts] & found[starts + length - levels[level - 1]]]
                    hashes = windows(words.hashes, length)
                if len(at):
                    text = np.searchsorted(words.first, at, side="right") - 1
                    yield _rows(hashes[at], keys[k + text], at - words.first[text])
    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that removes the words covered by the found windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, words in batch_words(batch["text"]):
                n, total = len(words.first) - 1, len(words.start)
                lists = batch["found"].slice(k, n)
                per_text = np.asarray(lists.value_lengths().fill_null(0))
                starts = np.asarray(lists.flatten()).astype(np.int64) + np.repeat(words.first[:-1], per_text)
                depth = np.zeros(total + length + 1, np.int64)
                np.add.at(depth, starts, 1)
                np.add.at(depth, starts + length, -1)
                kept = np.cumsum(depth)[:total] == 0
                # Kept words and the one white-space byte after each, except
                # after the last kept word of a text.
                until = np.concatenate([[0], np.cumsum(kept)])
                n_kept = until[words.first[1:]] - until[words.first[:-1]]
                begin, end = words.start[kept], words.end[kept]
                spaced = np.ones(len(begin), bool)
                spaced[until[words.first[1:]][n_kept > 0] - 1] = False
                edge = np.zeros(len(words.data) + 2, np.int32)
                edge[begin] += 1
                np.add.at(edge, end + spaced, -1)
                data = words.data.copy()
                data[end[spaced]] = 32
                data = data[np.cumsum(edge)[:len(data)] > 0]
                sizes = np.concatenate([[0], np.cumsum(end - begin + spaced)])
                offsets = sizes[until[words.first]].astype(np.int64)
                text = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
                n_words = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(k, n), pa.array(n_words.astype(np.int64)),
                     pa.array((n_words - n_kept).astype(np.int64)), text],
                    ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeats(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also
    starts anywhere else, in the same text or another.

    Words are separated by ASCII white space. Columns: doc_id, n_words (of the
    whole text), n_removed and text (the kept words joined by one space).
    Every copy of a passage goes, the first one too; a repeated row counts as
    another text. Null and empty texts give empty ones, texts shorter than a
    window are kept whole, a null doc_id is passed on, an empty table gives an
    empty result, and other columns are not read. Windows are compared by
    64-bit hashes.
    """
    levels = ladder(length)
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"))
    found = None
    for level in range(len(levels)):
        rows = texts if found is None else texts.join(found, "key", "left")
        compared = rows.mapInArrow(_compare(levels, level), "hash long, key long, at int, repeated boolean")
        met = F.count("*").over(Window.partitionBy("hash"))
        found = (compared.withColumn("met", met).where(F.col("repeated") | (F.col("met") > 1))
                 .groupBy("key").agg(F.collect_set("at").alias("found")))
    return (texts.join(found, "key", "left")
            .mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, text string"))
