"""Passages that repeat themselves: words that recur at a fixed distance.

Where a text says the same thing three times or more in a row, its words form a
run. Runs are found with suffix trees (Ukkonen's construction) of the words and
of their reversal. The tour through a tree answers how far two places agree in
constant time. Every run has a smallest rotation of its period (its Lyndon
root), which is the longest Lyndon word from some place on in one of two
alphabet orders. So each place gives two candidates, which are extended in both
directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerscope.llm.hashing import mix, windows

# Bytes of text after which a task hands on its results.
_PORTION = 4_000_000

_RUN = "struct<start: bigint, length: bigint, period: bigint>"
RUNS_SCHEMA = f"doc_id bigint, n_words bigint, runs array<{_RUN}>, strongest {_RUN}, collapsed string"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suffix_tree(word: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of ``word``, whose last symbol occurs nowhere else:
    the child of every (node x number of symbols + first symbol), and where the
    label of the edge to each node begins and stops."""
    n, base = len(word), max(word) + 1
    children: dict[int, int] = {}
    begin, stop, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(word):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * base + word[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begin)
                begin.append(i)
                stop.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                at = begin[child]
                span = stop[child] - at
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if word[at + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(begin)
                children[key] = middle
                children[middle * base + word[at + length]] = child
                children[middle * base + symbol] = middle + 1
                begin += (at, i)
                stop += (at + length, n)
                link += (0, 0)
                begin[child] = at + length
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return children, begin, stop, base


class _Agreement:
    """How many words agree from two places of a text on."""

    def __init__(self, word: list[int]):
        self.n = len(word)
        children, begin, stop, base = _suffix_tree(word)
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(-keys)
        parents = (keys[order] // base).tolist()
        below: list[list[int]] = [[] for _ in begin]
        for parent, child in zip(parents, np.fromiter(children.values(), np.int64, len(children))[order].tolist()):
            below[parent].append(child)
        # The tour through the tree, of which only the leaves are kept and the
        # shallowest node passed between two of them: their lowest common ancestor.
        depth, above = [0] * len(begin), [0] * len(begin)
        leaves, between, shallowest, open_nodes = [], [], 0, [0]
        n = self.n
        while open_nodes:
            node = open_nodes.pop()
            up = above[node]
            if up < shallowest:
                shallowest = up
            down = up + stop[node] - begin[node]
            if below[node]:
                for child in below[node]:
                    above[child] = down
                open_nodes += below[node]
            else:
                leaves.append(n - down)
                between.append(shallowest)
                shallowest = n
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        # Minima over 1, 2, 4, ... places of the tour.
        self.lowest = [np.array(between, np.int32)]
        while 2 ** len(self.lowest) <= n:
            last, half = self.lowest[-1], 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a <> b; none agree at the text's end."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.lowest[k][low[own]], self.lowest[k][high[own] + 1 - (1 << int(k))])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """The first later place with a smaller rank, else the end."""
    out, waiting = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def _runs(codes: list[int], shortest: int, times: int) -> np.ndarray:
    """Rows (start, length, period) of the runs of a text whose words are
    numbered from 1."""
    n = len(codes)
    forward = _Agreement([*codes, 0])
    rank = forward.rank.tolist()
    place = np.arange(n)
    starts, periods = [], []
    for order in (rank, [-r for r in rank]):
        period = np.array(_next_smaller(order)[:n]) - place
        # A root that takes in the end marker is none.
        fits = (times * period <= n) & (place + period <= n)
        starts.append(place[fits])
        periods.append(period[fits])
    start, period = np.concatenate(starts), np.concatenate(periods)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    after = forward.words(start, start + period)
    del forward
    # Reversed, the word before place i is at n - i.
    before = np.zeros(len(start), np.int64)
    inner = np.flatnonzero(start)
    before[inner] = _Agreement([*codes[::-1], 0]).words(n - start[inner], n - start[inner] - period[inner])
    found = np.stack([start - before, before + period + after, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, times * period)], axis=0)


def _stretches(codes: np.ndarray, shortest: int, times: int) -> list[tuple[int, int]]:
    """Where runs can lie: the stretches of words that are covered by windows
    occurring twice. All words of a run but its last period, and all but its
    first, lie in windows of ``shortest // times`` words that stand one period
    further on or back as well. As ``times`` is 2 or more, that is every word."""
    size = max(1, shortest // times)
    if len(codes) < max(shortest, 2):
        return []
    hashes = windows(mix(codes.astype(np.uint64)), size)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    change = np.zeros(len(codes) + 1, np.int64)
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    change[at] += 1
    change[at + size] -= 1
    edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= shortest]


def text_runs(words: list[bytes], shortest: int, times: int) -> np.ndarray:
    """The runs of a list of words as rows (start, length, period), by start,
    then period."""
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    found = [np.zeros((0, 3), np.int64)]
    for a, b in _stretches(np.array(codes), shortest, times):
        own: dict[int, int] = {}
        runs = _runs([own.setdefault(c, len(own) + 1) for c in codes[a:b]], shortest, times)
        found.append(runs + np.array([a, 0, 0]))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame, shortest: int = 24, times: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run said only once.

    A run is a stretch of at least ``shortest`` words and ``times`` (2 or more) periods, in
    which words one period apart are equal, and which no neighbouring word
    extends. Words are separated by ASCII white space and compared unchanged.

    Columns: doc_id, n_words, runs (start, length and period in words, from 0,
    by start, then period), strongest (the run with most periods; of equal
    ones the first, then the one with the smallest period; else null) and
    collapsed (the words, joined by one space, without those that a run
    contains after its first period). Null and empty texts have no words and an
    empty text; null and repeated ids keep their rows; an empty table gives an
    empty result; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[], [], [], [], []]
        size = 0

        def portion() -> pa.RecordBatch:
            ids, counts, runs, strongest, texts = columns
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(_ARROW_RUN)),
                 pa.array(strongest, _ARROW_RUN), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = (text.as_py() or b"").split()
                found = text_runs(words, shortest, times)
                rows = [dict(zip(("start", "length", "period"), r)) for r in found.tolist()]
                best = min(rows, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]),
                           default=None)
                collapsed = _collapse(words, found)
                for column, value in zip(columns, (doc_id.as_py(), len(words), rows, best, collapsed)):
                    column.append(value)
                size += len(collapsed)
                if size >= _PORTION:
                    yield portion()
                    columns, size = [[], [], [], [], []], 0
        yield portion()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text")).mapInArrow(run, RUNS_SCHEMA)
