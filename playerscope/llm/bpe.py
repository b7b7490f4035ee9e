"""Byte-pair encoding and decoding with an index of pair occurrences.

A task encodes the distinct words of a batch together. An index maps every
pair of neighbouring symbols that has a merge rule to all its places. The rules
with places are applied in ascending order of rank, each at all its places
at once, and only the pairs beside a merged one are filed anew.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What the split pattern of the vocabulary file means for text beyond ASCII
# and, faster, for ASCII text that is already lower-cased.
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_ANY = regex.compile(_ENDINGS + r"|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_ASCII = re.compile(_ENDINGS + r"|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
# Bytes of text encoded together, and of words that a task remembers.
_PORTION, _REMEMBERED = 2_000_000, 16_000_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes
    stand for themselves, the others for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """A lower-casing BPE vocabulary with marked word ends.

    ``inner`` and ``final`` give the symbol of a byte inside and at the end of a
    word; merge rule r joins ``left[r]`` and ``right[r]`` to ``joined[r]``, and
    ``pairs`` (sorted) with ``ranks`` finds the rule of a pair."""
    tokens: list[str]
    special: dict[str, int]
    inner: np.ndarray
    final: np.ndarray
    left: np.ndarray
    right: np.ndarray
    joined: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file of the tokenizers library's format."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in [*vocab.items(), *special.items()]:
            tokens[i] = token
        letters = _byte_letters()
        rules = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]], np.int64)
        pairs = rules[:, 0] << 32 | rules[:, 1]
        order = np.argsort(pairs)
        return cls(tokens, special, np.array([vocab[c] for c in letters], np.int64),
                   np.array([vocab[c + suffix] for c in letters], np.int64),
                   rules[:, 0], rules[:, 1], rules[:, 2], pairs[order], order)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rule of each pair, or -1. Negative symbols have none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], -1)


class _PairIndex:
    """The places of every pair that has a merge rule, by the rule's rank."""

    def __init__(self) -> None:
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def file(self, ranks: np.ndarray, at: np.ndarray) -> None:
        some = ranks >= 0
        ranks, at = ranks[some], at[some]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            rank = int(ranks[begin])
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.active, rank)
            self.places[rank].append(at[begin:end])

    def take(self) -> tuple[int, np.ndarray]:
        """The lowest active rank and its places in text order."""
        rank = heapq.heappop(self.active)
        return rank, np.unique(np.concatenate(self.places.pop(rank)))


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The token ids of each (non-empty) word, as little-endian 32-bit numbers."""
    if not words:
        return []
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    # Words are set apart by a symbol that no rule joins.
    symbol = np.full(len(data) + len(words) + 1, -1, np.int64)
    place = np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes) + 1
    symbol[place] = vocabulary.inner[data]
    symbol[place[ends - 1]] = vocabulary.final[data[ends - 1]]
    after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)

    index = _PairIndex()
    index.file(vocabulary.rank(symbol[:-1], symbol[1:]), np.arange(len(symbol) - 1))
    while index.active:
        rank, at = index.take()
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[symbol[at] == left]
        at = at[symbol[after[at]] == right]
        if left == right and len(at) > 1:  # in "aaa" the first two are joined
            free, last = [], -1
            for p in at.tolist():
                if p != last:
                    free.append(p)
                    last = int(after[p])
            at = np.array(free, np.int64)
        if not len(at):
            continue
        gone = after[at]
        symbol[at], symbol[gone] = vocabulary.joined[rank], -2
        after[at] = after[gone]
        before[after[at]] = at
        both = np.concatenate([before[at], at])
        index.file(vocabulary.rank(symbol[both], symbol[after[both]]), both)

    alive = symbol >= 0
    until = np.cumsum(alive)[place[ends - 1]] * 4
    ids = symbol[alive].astype("<u4").tobytes()
    return [ids[a:b] for a, b in zip([0, *until[:-1].tolist()], until.tolist())]


def _words(text: str) -> list[str]:
    if text.isascii():
        return _ASCII.findall(text.lower())
    # A capital sigma is lower-cased alike in every place.
    return _ANY.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def _portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about _PORTION bytes of ``column``; a larger value
    is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    k = 0
    while k < len(batch):
        room = _PORTION + (ends[k - 1] if k else 0)
        until = max(k + 1, int(np.searchsorted(ends, room, side="right")))
        yield batch.slice(k, until - k)
        k = until


def _encoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary: Vocabulary = shared.value
        marks = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        special = {s: int(i).to_bytes(4, "little") for s, i in vocabulary.special.items()}
        known: dict[str, bytes] = {}
        remembered = 0
        for batch in batches:
            for part in _portions(batch, "text"):
                texts = [[(piece, piece in special) for piece in marks.split(t or "")]
                         for t in part["text"].to_pylist()]
                texts = [[piece if mark else _words(piece) for piece, mark in pieces] for pieces in texts]
                if remembered > _REMEMBERED:
                    known, remembered = {}, 0
                new = list({w for pieces in texts for p in pieces if isinstance(p, list) for w in p} - known.keys())
                known.update(zip(new, encode_words([w.encode() for w in new], vocabulary)))
                # A word and its ids take about a hundred bytes besides their own.
                remembered += sum(map(len, new)) + 100 * len(new)
                ids = [b"".join([special[p] if isinstance(p, str) else b"".join(map(known.__getitem__, p))
                                 for p in pieces]) for pieces in texts]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])
    return run


def _decoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value.tokens
        for batch in batches:
            for part in _portions(batch, "ids"):
                texts = [" ".join(map(tokens.__getitem__, np.frombuffer(i or b"", "<u4").tolist()))
                         for i in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])
    return run


def default_vocabulary() -> str:
    """The lower-casing vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def encode(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and ids (binary, little-endian
    unsigned 32-bit numbers).

    Gives what the tokenizers library gives for the same file without added
    special tokens; a special token's string in a text becomes that token. Null
    and empty texts have no tokens, repeated rows and null ids are encoded
    like any other, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary or default_vocabulary()))
    return _texts(docs, id_col, text_col).mapInArrow(_encoder(shared), "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of :func:`encode` with ``decoded``, their tokens joined by one
    space. The vocabulary lower-cases and drops white space, so this is its
    normal form of a text, not the text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary or default_vocabulary()))
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        _decoder(shared), "doc_id long, n_tokens long, ids binary, decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """:func:`decode` of :func:`encode`, in one Python worker for each task,
    which holds the vocabulary once."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary or default_vocabulary()))
    encoder, decoder = _encoder(shared), _decoder(shared)
    return _texts(docs, id_col, text_col).mapInArrow(
        lambda batches: decoder(encoder(batches)), "doc_id long, n_tokens long, ids binary, decoded string")
