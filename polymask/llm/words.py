"""Whole batches of texts split into hashed words with array operations.

A word is a run of bytes other than space and the control characters 9 to 13. Every word, and any
slice of one, has a 64-bit hash: the sum of a random number per byte value times a power of an odd
constant, taken from running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
#: Bytes of text that one array pass works on; a single longer text is one pass of its own.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Words:
    """The words of consecutive texts.

    ``first`` and ``last`` are byte positions in ``data`` (last exclusive); ``offsets[i]`` is the
    number of words before text ``i``, with the total at the end."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool, marks: bool = True):
        self.data, self.bounds = data, bounds
        inside = ~(_IS_SPACE if marks else _IS_MARK)[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        cuts = bounds[(bounds > 0) & (bounds < len(data))]
        begins[cuts] = inside[cuts]  # texts follow each other without a gap
        ends[cuts - 1] = inside[cuts - 1]
        self.first, self.last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.offsets = np.searchsorted(self.first, bounds)
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTES)[data] * up[:len(data)], out=self._sums[1:])

    def slices(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``first`` to ``last``."""
        return mix((self._sums[last] - self._sums[first]) * self._down[first])

    def hashes(self) -> np.ndarray:
        return self.slices(self.first, self.last)

    def texts(self) -> np.ndarray:
        """The number of its text for every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.offsets))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by its first word (runs over the end of the
    array are left out; the caller drops those that cross into the next text)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k:k + count]
    return mix(out)


def chunks(texts: pa.Array, fold_case: bool = False, marks: bool = True) -> Iterator[tuple[int, int, Words]]:
    """``(start, stop, words)`` for consecutive slices of a string column; nulls have no words.

    Without ``marks``, ASCII marks separate words as spaces do."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + CHUNK_BYTES, "right")) - 1)
        part = bounds[start:stop + 1]
        yield start, stop, Words(data[part[0]:part[-1]], part - part[0], fold_case, marks)
        start = stop
