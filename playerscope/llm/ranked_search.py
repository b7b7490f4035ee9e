"""The documents of a corpus that fit a query text best, by its words.

Each task holds the posting lists of a segment of the corpus: for each term, the
documents that hold it and what it adds to their scores. A table of range
maxima over each list bounds the score of any interval of documents by the sum
of its terms' maxima. The interval with the highest bound is examined first: it
is split at the document to which one term adds most, and an interval that
cannot reach the best scores known is never entered.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerscope.session import written_once

# Query text searched in one pass. A larger query set takes several.
PASS_BYTES = 8_000_000
# Postings in a segment; a single larger document is a segment of its own.
SEGMENT = 500_000
# Intervals of at most so many documents are scored whole.
LEAF = 64
# Intervals that are examined together.
_TOGETHER = 32

_LETTERS = (string.ascii_letters + string.digits).encode()
_FOLD = bytes(ord(chr(b).lower()) if b in _LETTERS else b if b >= 128 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Letters and digits that stand together, A-Z as a-z. Every character
    outside ASCII counts as a letter."""
    return (text or b"").translate(_FOLD).split()


def _index(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from texts to their number of terms, and the number and
    count of each that is in the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                held = Counter(words)
                own = held.keys() & known.keys()
                sizes.append(len(words))
                numbers.append([known[w] for w in own])
                counts.append([held[w] for w in own])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])
    return run


class _Segment:
    """Posting lists with their range maxima."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.ids, self.n = ids, len(ids)
        order = np.lexsort((doc, term))
        self.doc, self.impact = doc[order], impact[order]
        self.key = term[order].astype(np.int64) * self.n + self.doc
        longest = int(np.bincount(term).max()) if len(term) else 1
        # Where the greatest of 1, 2, 4, ... postings stands.
        self.greatest = np.zeros((longest.bit_length(), len(order)), np.int32)
        self.greatest[0] = np.arange(len(order))
        for k in range(1, len(self.greatest)):
            half = 1 << (k - 1)
            left, right = self.greatest[k - 1][:-half], self.greatest[k - 1][half:]
            self.greatest[k] = self.greatest[k - 1]
            self.greatest[k][:-half] = np.where(self.impact[left] >= self.impact[right], left, right)

    def at(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The first posting of each term from each document on."""
        return np.searchsorted(self.key, term * self.n + doc)

    def peaks(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest posting of each range and its impact, 0 for an empty one."""
        held = end > begin
        size = np.where(held, end - begin, 1)
        level = np.frexp(size.astype(float))[1] - 1
        begin = np.minimum(begin, len(self.key) - 1)
        left, right = self.greatest[level, begin], self.greatest[level, begin + size - (1 << level)]
        best = np.where(self.impact[left] >= self.impact[right], left, right)
        return best, np.where(held, self.impact[best], 0)

    def search(self, term: np.ndarray, times: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that include the ``top`` best, ties and all, if
        they reach ``least``."""
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        best = np.zeros(0, np.int64)

        def intervals(low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple:
            peak, impact = self.peaks(begin, end)
            added = impact * times
            split = self.doc[peak[np.arange(len(low)), added.argmax(axis=1)]]
            return low, high, begin, end, split, added.sum(axis=1)

        def keep(doc: np.ndarray, score: np.ndarray) -> None:
            nonlocal best, least
            some = score >= max(least, 1)
            found.append(doc[some])
            scores.append(score[some])
            best = np.concatenate([best, score[some]])
            if len(best) >= top:
                best = -np.partition(-best, top - 1)[:top]
                least = max(least, int(best.min()))

        every = np.array([0]), np.array([self.n])
        waiting = intervals(*every, *(self.at(term[None, :], x[:, None]) for x in every))
        while len(waiting[0]):
            waiting = tuple(x[waiting[5] >= max(least, 1)] for x in waiting)
            if len(waiting[0]) > _TOGETHER:
                order = np.argpartition(-waiting[5], _TOGETHER)
                now, waiting = (tuple(x[part] for x in waiting) for part in (order[:_TOGETHER], order[_TOGETHER:]))
            else:
                now, waiting = waiting, tuple(x[:0] for x in waiting)
            small = now[1] - now[0] <= LEAF
            low, _, begin, end, _, _ = (x[small] for x in now)
            if len(low):
                size = (end - begin).ravel()
                until = np.cumsum(size)
                at = np.arange(until[-1]) + np.repeat(begin.ravel() - until + size, size)
                place = (np.repeat(np.repeat(np.arange(len(low)) * LEAF - low, len(term)), size) + self.doc[at])
                # Sums of doubles are exact below 2^53.
                score = np.bincount(place, self.impact[at] * np.repeat(np.tile(times, len(low)), size)).astype(np.int64)
                place = np.flatnonzero(score)
                keep(low[place // LEAF] + place % LEAF, score[place])
            low, high, begin, end, split, _ = (x[~small] for x in now)
            if len(low):
                middle = self.at(term[None, :], split[:, None])
                after = middle + ((middle < end) & (self.doc[np.minimum(middle, len(self.doc) - 1)] == split[:, None]))
                keep(split, (np.where(after > middle, self.impact[np.minimum(middle, len(self.doc) - 1)], 0)
                             * times).sum(axis=1))
                parts = intervals(np.concatenate([low, split + 1]), np.concatenate([split, high]),
                                  np.concatenate([begin, after]), np.concatenate([middle, end]))
                waiting = tuple(np.concatenate(x) for x in zip(waiting, parts))
        doc, score = np.concatenate(found), np.concatenate(scores)
        some = score >= least
        return doc[some], score[some]


def _search(shared, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from indexed documents to the best of them per query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = shared.value
        best: dict[int, list[tuple[int, bool, int]]] = {}

        def segment(rows: pa.Table) -> None:
            rows = rows.combine_chunks().sort_by("n_terms")
            lengths, number = np.unique(rows["n_terms"].to_numpy(), return_inverse=True)
            # Python's integers, as the product may exceed 64 bits.
            norm = np.array([75 + 25 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)[number]
            held = rows["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy())
            term = held.flatten().to_numpy()
            count = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            if not len(term):
                return
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[doc]))
            ids = rows["doc_id"].to_pylist()
            own = _Segment(np.array(ids, object), doc, term, impact)
            for k, (numbers, times) in enumerate(queries):
                known = best.get(k, [])
                least = -known[-1][0] if len(known) == top else 0
                docs, scores = own.search(numbers, times, top, least)
                if len(docs):
                    # Equal scores by ascending id, null last.
                    best[k] = sorted(known + [(-s, ids[d] is None, ids[d] or 0)
                                              for d, s in zip(docs.tolist(), scores.tolist())])[:top]

        waiting, size = [], 0
        for batch in batches:
            ends = np.cumsum(batch["terms"].value_lengths().to_numpy())
            begin = 0
            while begin < len(batch):
                room = SEGMENT - size + (ends[begin - 1] if begin else 0)
                end = max(int(np.searchsorted(ends, room, side="right")), begin + (not waiting))
                if end > begin:
                    waiting.append(batch.slice(begin, end - begin))
                    size += int(ends[end - 1] - (ends[begin - 1] if begin else 0))
                if end < len(batch):
                    segment(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
                begin = end
        if waiting:
            segment(pa.Table.from_batches(waiting))
        rows = [(k, None if null else doc_id, -score) for k, found in best.items() for score, null, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         ["query", "doc_id", "score"])
    return run


def _best(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 20,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents of ``docs`` for each text of ``items`` (item_id,
    text): item_id, rank (from 1), doc_id and score, equal scores by doc_id.

    A term adds to the score of a document that holds it, the more the rarer it
    is among documents, the more often it stands there and the shorter the
    document is (with saturation, as in BM25), in integers, so that results do
    not depend on the order of summing. A term that an item repeats counts each
    time. Documents without any of the terms are not returned. Null texts have
    no terms; each row of ``docs`` is a document, null ids come last among
    equals; equal rows of ``items`` are one; empty tables give an empty
    result; other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")
                         ).distinct()
    passes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // PASS_BYTES + 1
    out = None
    for i in range(passes):
        own = [(r.item_id, Counter(terms(r.text)))
               for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()]
        own = [(item_id, held) for item_id, held in own if held]
        vocabulary = {w: k for k, w in enumerate(sorted(set().union(*(held for _, held in own))))}
        index = written_once(texts.mapInArrow(
            _index(spark.sparkContext.broadcast(vocabulary)),
            "doc_id long, n_terms long, terms array<int>, counts array<int>"), "search-index")
        n_docs, n_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        # One row for each term of the queries.
        holding = np.zeros(len(vocabulary), np.int64)
        for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[r.term] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()],
                           np.int64)
        queries = [(np.array([vocabulary[w] for w in held], np.int64), np.array([*held.values()], np.int64))
                   for _, held in own]
        found = index.mapInArrow(_search(spark.sparkContext.broadcast((queries, weights, n_docs, n_terms)), top),
                                 "query long, doc_id long, score long")
        # Tasks return the best of their own; these are narrowed down in two
        # steps, so that no task gets those of all others.
        found = _best(_best(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["query", "part"], top),
                      ["query"], top)
        names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(own)], "number long, item_id long")
        ranked = found.join(F.broadcast(names), F.col("query") == F.col("number")).select(
            "item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.union(ranked)
    return out
