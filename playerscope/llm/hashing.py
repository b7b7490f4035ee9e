"""Hashes of words and word windows, computed on whole Arrow batches.

A text is split at ASCII white space. Hashes depend on the content alone, so
they agree between tasks, executors and runs. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in portions of about this many bytes, which bounds the
# memory of a task. One longer text is a portion of its own.
PORTION = 2_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(a: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (SplitMix64)."""
    a = (a ^ (a >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    a = (a ^ (a >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return a ^ (a >> np.uint64(31))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """The words of consecutive texts: the hash of each word, where it lies in
    ``data``, and the words of text k at ``first[k]:first[k + 1]``."""
    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _split(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    white = _WHITE[data]
    # Text ends count as white space.
    begins = ~white
    begins[1:] &= white[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[inner] = ~white[inner]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, np.zeros(0, np.uint64), start, start, first)
    stops = np.flatnonzero(white)
    at = np.searchsorted(stops, start)
    end = np.where(at < len(stops), stops[np.minimum(at, len(stops) - 1)] if len(stops) else len(data), len(data))
    end = np.minimum(end, offsets[np.searchsorted(offsets, start, side="right")])
    length = end - start
    # The sum over a word of (its bytes' numbers) x (their places' numbers).
    value = _BYTE[_LOWER[data] if lower else data]
    value[white] = 0
    place = np.arange(len(data)) - np.repeat(start, np.diff(start, append=len(data))) if start[0] == 0 else None
    if place is None:
        place = np.zeros(len(data), np.int64)
        place[start[0]:] = np.arange(start[0], len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    odd = mix(np.arange(int(length.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    value *= odd[np.minimum(place, len(odd) - 1)]
    return Words(data, mix(np.add.reduceat(value, start) + length.astype(np.uint64)), start, end, first)


def batch_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of a binary Arrow array in portions: the index of a portion's
    first text, and its words. Null texts are empty. ``lower``: A-Z count as
    a-z."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    k = 0
    while k < len(texts):
        until = max(k + 1, int(np.searchsorted(offsets, offsets[k] + PORTION, side="right")) - 1)
        until = min(until, len(texts))
        own = offsets[k:until + 1]
        yield k, _split(data[own[0]:own[-1]], own - own[0], lower)
        k = until


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, by doubling: a window is
    the pair of two (overlapping) windows of at least half its length."""
    span, out = 1, hashes
    while span < length:
        step = min(span, length - span)
        if len(out) <= step:
            return out[:0]
        out = _pair(out[:-step], out[step:])
        span += step
    return out


def within(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` words that lie in one text."""
    starts = np.arange(max(0, int(first[-1]) - length + 1))
    return starts[starts + length <= np.repeat(first[1:], np.diff(first))[:len(starts)]]
