"""Hashes of the words and word shingles of many texts at once, with numpy.

A word is a run of bytes that are not separators.  Its hash is a polynomial over the bytes, taken
from running sums, so a text costs a few array operations and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Texts are hashed in groups of about this many bytes, which keeps the arrays in the CPU's cache.
GROUP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE = np.uint64(0xD6E8FEB86659FD93)


def _letters(separators: bytes) -> np.ndarray:
    """A random value per byte: 0 for separators, the same for A-Z and a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(index of the first text, texts) for runs of whole texts of about ``limit`` bytes; a longer
    text stands alone.  Null texts become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield at, texts[at:to]
        at = to


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` (large strings without nulls) in order, and offsets: the
    words of text i are ``hashes[offsets[i]:offsets[i + 1]]``.  A-Z and a-z are alike."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    bounds = ends - ends[0]
    values = _letters(separators)[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values != 0
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]  # words end where their text ends
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[stops] - sums[starts]) * back[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in order, and their offsets by text.  A text with fewer
    words has one shingle, its whole sequence; a text without words has none."""
    n = np.diff(offsets)
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.zeros(len(many) + 1, np.int64)
    np.cumsum(many, out=out[1:])
    at = np.repeat(offsets[:-1] - out[:-1], many) + np.arange(out[-1])
    end = np.repeat(offsets[1:], many)
    total = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        total = np.where(at + k < end, total * _SHINGLE + padded[at + k], total)
    return mix(total), out


def distinct_sorted(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, ascending, with their offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][offsets[:-1] < len(values)]] = True
    return values[new], np.append(0, np.cumsum(new))[offsets]
