"""Words and word windows of whole text columns, found and hashed with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Texts arrive as Arrow arrays inside Spark tasks and
are worked through in slices of a few megabytes, so a task's memory depends on
the slice and on the longest single text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 64, 256, dtype=np.uint64)
NEWLINE = np.arange(256) == 10
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse (modulo 2^64) to the powers 0 to n - 1."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        rows = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            rows.append(np.multiply.accumulate(steps))
        _powers = (rows[0], rows[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of the texts of one slice, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``data`` holds the
    texts' bytes, ``offsets`` their bounds.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    gaps: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        up, down = _base_powers(len(self.data))
        codes = np.where(self.gaps, np.uint64(0), _BYTE_CODES)
        sums = np.add.reduceat(codes[self.data] * up[: len(self.data)], self.start)
        return mix(sums * down[self.start] + (self.end - self.start).astype(np.uint64))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's windows of ``size`` words, and where each text's windows begin.

        A text with fewer words (but any) has one window: all its words.
        """
        n = np.diff(self.first)
        counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        total = len(hashes)
        value = np.full(total, size, np.uint64)
        for k in range(size):
            reach = total - k
            if reach > 0:
                value[:reach] = mix(value[:reach] * np.uint64(_BASE) + hashes[k:])
        # position of each window's first word: the text's first word and the window's rank
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], counts)
        out = value[at]
        for i in np.flatnonzero((n > 0) & (n < size)):
            h = np.full(1, n[i], np.uint64)
            for w in hashes[self.first[i]:self.first[i + 1]]:
                h = mix(h * np.uint64(_BASE) + w)
            out[bounds[i]] = h[0]
        return out, bounds


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of 64-bit ``keys`` by rising key, equal ones by place, and which of these keys equal the one before.

    Keys and places are sorted as one number, which is faster than sorting places by key.
    Different keys that look equal in the bits left for them are rare and sorted the slower way.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))
    at = (packed & low).view(np.int64)
    found = keys[at]
    same = np.zeros(len(keys), bool)
    np.equal(found[1:], found[:-1], out=same[1:])
    if np.any(same[1:] != ((packed[1:] ^ packed[:-1]) <= low)):
        at = np.argsort(keys, kind="stable")
        same[1:] = keys[at[1:]] == keys[at[:-1]]
    return at, same


def repeated(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of these are not the first."""
    key = mix(values + np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)) * np.uint64(_BASE))
    at, same = in_order(key)
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[at[same]] = True
    twice[at] = same | np.append(same[1:], np.zeros(min(len(key), 1), bool))
    return twice, later


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the bounds of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    return data, bounds - bounds[0] if len(texts) else np.zeros(1, np.int64)


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> Words:
    """The words of each text, or its lines that are not empty when ``gaps`` is ``NEWLINE``."""
    solid = ~gaps[data]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[heads] = solid[heads]
    ends[tails] = solid[tails]
    start = np.flatnonzero(starts)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets), gaps)


def slices(table: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges whose texts take about ``limit`` bytes; a longer text stands alone."""
    data, offsets = text_bytes(table.column(column))
    lo = 0
    while lo < table.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        hi = min(hi, table.num_rows)
        yield table.slice(lo, hi - lo), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi
