"""Secrets in texts: known forms of credentials, and strings that look random.

Keys and tokens are drawn at random from an alphabet, which words, names and
numbers are not. Every long string is tested in the encoding that its characters
suggest: are its characters spread evenly over the alphabet (chi-squared), do
runs of digits, capitals and small letters end as soon as chance has it (runs),
and are neighbours independent (serial correlation)? A string that passes as random is
then held against ordinary text, whose values in the same three tests follow
from the pairs of characters in the whole corpus. The share of ordinary strings
among those reported is controlled separately for short and for long strings, as
the tests tell more of long ones.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerscope.session import written_once

# Known forms: what to find, the group that must be long enough, its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # Shorter ones need not be found first, as a match takes in all such characters.
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

# Alphabets from the smallest on; a string belongs to the first that has all of
# its characters.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": "234567" + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
}
_KINDS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
_STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_NORMAL = NormalDist()
# Steps in which probabilities are counted: a factor of two is four steps.
_STEPS, _LEAST = 4, 400


@dataclass
class _Encoding:
    """An alphabet, and how ordinary text in it behaves."""
    size: int
    value: np.ndarray
    kind: np.ndarray
    random_changes: tuple[float, float]
    uneven: float
    changes: float
    correlation: float


def _encodings(pairs: np.ndarray) -> dict[str, _Encoding]:
    """``pairs[a, b]``: how often ASCII character b follows a in the corpus."""
    out = {}
    for name, letters in ALPHABETS.items():
        k, codes = len(letters), np.frombuffer(letters.encode(), np.uint8)
        value = np.full(128, -1)
        value[codes] = np.arange(k)
        # Where all characters are of one kind, the alphabet's halves take its place.
        kind = np.select([[c in group for c in letters] for group in _KINDS], range(len(_KINDS)), len(_KINDS))
        if len(set(kind)) == 1:
            kind = (np.arange(k) >= k // 2).astype(int)
        held = np.bincount(kind) / k
        change = 1 - float(held @ held)
        # Every pair counts as seen once in k x k more, so that nothing is impossible.
        seen = pairs[np.ix_(codes, codes)] + 1 / k ** 2
        seen = seen / seen.sum()
        share, place = seen.sum(axis=1), np.arange(k) - (k - 1) / 2
        mean = share @ place
        spread = share @ (place - mean) ** 2
        out[name] = _Encoding(k, value, kind, (change, float(held @ (1 - held) ** 2) - change ** 2),
                              float(k * ((share - 1 / k) ** 2).sum()),
                              float(seen[kind[:, None] != kind].sum()),
                              float((place - mean) @ seen @ (place - mean) / spread))
    return out


def _chance(text: str, encodings: dict[str, _Encoding]) -> float | None:
    """How likely ordinary text is to look as random as this string; None if
    the string doesn't pass as random, or is in no known encoding. Nor are
    numbers judged, whose digits are as random as those of keys."""
    if text.isdigit():
        return None
    codes = np.frombuffer(text.encode(), np.uint8)
    code = next((e for e in encodings.values() if (e.value[codes] >= 0).all()), None)
    if code is None:
        return None
    n, k, value = len(codes), code.size, code.value[codes]
    squares = k / n * float((np.bincount(value, minlength=k) ** 2).sum()) - n
    changes = int(np.count_nonzero(np.diff(code.kind[value])))
    place = value - (k - 1) / 2
    correlation = float(place[1:] @ place[:-1]) / (n - 1) / ((k * k - 1) / 12)
    # Each test's deviations from a random string.
    change, twice = code.random_changes
    apart = ((squares - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n),
             (changes - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change) + 2 * (n - 2) * twice),
             correlation * math.sqrt(n - 1))
    if max(map(abs, apart)) > 4:
        return None
    # And from ordinary text towards a random one.
    more = n * code.uneven
    even = (k - 1 + more - squares) / math.sqrt(2 * (k - 1) + 4 * more)
    mixed = (changes - 0.5 - (n - 1) * code.changes) / math.sqrt((n - 1) * code.changes * (1 - code.changes))
    free = (code.correlation - correlation) * math.sqrt(n - 1)
    return min(1.0, 3 * _NORMAL.cdf(-max(even, mixed, free)))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each ASCII character follows each other one."""
    counts = np.zeros(128 * 128, np.int64)
    for batch in batches:
        for text in batch["text"]:
            codes = np.frombuffer(text.as_buffer() or b"", np.uint8).astype(np.int64) if text.is_valid else counts[:0]
            both = (codes[:-1] < 128) & (codes[1:] < 128)
            counts += np.bincount((codes[:-1] * 128 + codes[1:])[both], minlength=128 * 128)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["pair", "times"])


_SPAN = pa.struct([("begin", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_MAYBE = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("band", pa.int32()), ("step", pa.int32())])


def _scan(encodings: dict[str, _Encoding]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from texts to the spans of known forms, and to strings
    that pass as random, with their band of length and chance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, maybe = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                known.append([{"begin": m.start(), "kind": kind, "end": m.end()}
                              for kind, (form, group, least) in enumerate(FORMS.values())
                              for m in form.finditer(text) if len(m[group]) >= least])
                strings = []
                for m in _STRING.finditer(text):
                    if (chance := _chance(m[0], encodings)) is not None:
                        step = min(_LEAST, math.floor(-_STEPS * math.log2(chance))) if chance else _LEAST
                        strings.append({"begin": m.start(), "end": m.end(), "band": len(m[0]).bit_length(), "step": step})
                maybe.append(strings)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(known, pa.list_(_SPAN)), pa.array(maybe, pa.list_(_MAYBE))],
                ["doc_id", "known", "maybe"])
    return run


def _limits(counts: list[tuple[int, int, int]], share: float) -> dict[int, int]:
    """For each band of length, the step from which on strings are reported:
    of those, ordinary text explains at most ``share`` (Benjamini and Hochberg).
    ``counts``: band, step and number of strings."""
    limits = {0: _LEAST + 1}
    for band in {b for b, _, _ in counts}:
        own = sorted(((step, n) for b, step, n in counts if b == band), reverse=True)
        every, held = sum(n for _, n in own), 0
        for step, n in own:
            held += n
            if every * 2 ** (-step / _STEPS) <= share * held:
                limits[band] = step
    return limits


def find_secrets(docs: DataFrame, share: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where secrets stand in every text.

    Columns: doc_id, known (credentials assigned to a name, access keys and
    long hexadecimal numbers) and spans (those and random strings), both arrays
    of begin, kind (its place in assign, access, hex, random) and end, in
    characters, sorted. At most ``share`` of the random strings are expected to
    be ordinary text. Null and empty texts hold none; null and repeated ids
    keep their rows; an empty table gives an empty result; other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # At most 128 x 128 rows.
    pairs = np.zeros(128 * 128)
    for r in (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_pairs, "pair long, times long")
              .groupBy("pair").agg(F.sum("times").alias("times")).collect()):
        pairs[r.pair] = r.times
    found = written_once(texts.mapInArrow(
        _scan(_encodings(pairs.reshape(128, 128))),
        "doc_id long, known array<struct<begin: long, kind: int, end: long>>, "
        "maybe array<struct<begin: long, end: long, band: int, step: int>>"), "secrets")
    counts = found.select(F.inline("maybe")).groupBy("band", "step").count().collect()
    limits = _limits([(r.band, r.step, r["count"]) for r in counts], share)
    least = F.create_map(*(F.lit(x) for item in limits.items() for x in item))
    reported = F.filter("maybe", lambda s: s.step >= F.coalesce(least[s.band], F.lit(_LEAST + 1)))
    random = F.transform(reported, lambda s: F.struct(s.begin.alias("begin"), F.lit(len(FORMS)).alias("kind"),
                                                      s.end.alias("end")))
    return found.select("doc_id", F.sort_array("known").alias("known"),
                        F.sort_array(F.concat("known", random)).alias("spans"))
