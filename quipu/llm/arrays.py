"""Vectorised text primitives for Arrow batches.

A text column is handled as one byte buffer with document bounds.  Words,
lines and n-grams become arrays of positions and 64-bit hashes, so a task
spends a few machine instructions per byte and holds a few megabytes at a
time, whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SYMBOLS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}

#: Bytes that belong to a word when only ASCII white space separates words.
PRINTED = np.ones(256, bool)
PRINTED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to a word of ASCII letters, digits and any non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the index of the first row, the bytes, and the bounds of the texts
    in them (one more than there are texts).  A null text counts as empty; a
    text longer than the limit forms a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers.get(name, ())) < size:
        values = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        values[0] = 1
        _powers[name] = np.cumprod(values, dtype=np.uint64)
    return _powers[name][:size]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` hashes any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * _power("base", _BASE, len(data) or 1)[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal spans hash alike wherever they stand."""
    return mix((sums[end] - sums[start]) * _power("inverse", _INVERSE, len(sums))[start])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes, none across two texts, and
    the bounds of each text's runs."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    before[bounds[:-1][bounds[:-1] < len(inside)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-aware hashes of every ``size`` consecutive values."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k:k + count]
    return mix(out)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Marks the windows of ``size`` words that lie within one text."""
    total = int(bounds[-1])
    whole = np.zeros(max(total - size + 1, 0), np.int8)
    marks = np.zeros(total + 1, np.int32)
    counts = np.diff(bounds)
    long = counts >= size
    np.add.at(marks, bounds[:-1][long], 1)
    np.add.at(marks, bounds[1:][long] - size + 1, -1)
    return np.cumsum(marks)[:len(whole)] > 0


def owner(bounds: np.ndarray) -> np.ndarray:
    """The text that each word (or line) belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Totals per text of values aligned with the bounds."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def covered(starts: np.ndarray, sizes: np.ndarray | int, total: int) -> np.ndarray:
    """Marks the positions inside any of the spans."""
    marks = np.zeros(total + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + sizes, -1)
    return np.cumsum(marks)[:total] > 0


class HashIndex:
    """Finds 64-bit hashes among a fixed set; a bitmap turns most misses away."""

    def __init__(self, keys: np.ndarray, bits: int = 20) -> None:
        self.keys = np.unique(keys.astype(np.uint64))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the set, and their place in ``keys``."""
        maybe = np.flatnonzero(self.seen[hashes >> self.shift])
        if not len(self.keys):
            return maybe, maybe
        place = np.searchsorted(self.keys, hashes[maybe])
        hit = self.keys[np.minimum(place, len(self.keys) - 1)] == hashes[maybe]
        return maybe[hit], place[hit]


class Numbering:
    """Numbers 64-bit hashes in the order in which they are first seen."""

    def __init__(self) -> None:
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of sorted, different hashes, and which of them are new."""
        place = np.searchsorted(self.keys, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.keys):
            new = self.keys[np.minimum(place, len(self.keys) - 1)] != hashes
        numbers = np.empty(len(hashes), np.int64)
        numbers[~new] = self.numbers[place[~new]]
        numbers[new] = len(self.keys) + np.arange(np.count_nonzero(new))
        self.keys = np.insert(self.keys, place[new], hashes[new])
        self.numbers = np.insert(self.numbers, place[new], numbers[new])
        return numbers, new
