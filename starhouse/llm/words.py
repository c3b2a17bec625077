"""Words of whole Arrow text columns as arrays of 64-bit hashes.

Operators that look at every word position of a corpus share these helpers. They
work on the column's buffers, so no Python object is made per word. A word is a
run of bytes other than space and the control characters 0x09 to 0x0D; A-Z are
lower-cased first. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once, which bounds the temporary arrays.
PIECE_BYTES = 1 << 20
#: Text bytes per group of rows that operators handle at once.
GROUP_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and ASCII punctuation, for operators that compare bare words.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def _piece(data: np.ndarray, row_starts: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of `data`; a row start always begins a new word."""
    solid = ~blank[data]
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = ~solid[:-1]
    cut[row_starts] = True
    first = np.flatnonzero(solid & cut[:-1])
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~solid[1:] | cut[1:-1]
    end = np.flatnonzero(solid & after) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    value = (total[end] - total[first]) * _power(_INVERSE, len(data))[first]
    return mix(value + (end - first).astype(np.uint64)), first, end


class Words:
    """Words of consecutive rows: row i has the words `bounds[i]` up to `bounds[i + 1]`."""

    def __init__(self, column: pa.Array, blank: np.ndarray = _SPACE):
        self.blank = blank
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, dtype=np.int64)
        self.data = data[offsets[0] : offsets[-1]] if len(offsets) else data[:0]
        hashes, firsts, ends, at = [], [], [], 0
        while at < len(self.data):
            to = self._cut(at)
            inside = self.offsets[np.searchsorted(self.offsets, at) : np.searchsorted(self.offsets, to)] - at
            h, first, end = _piece(self.data[at:to], inside, blank)
            hashes.append(h)
            firsts.append(first + at)
            ends.append(end + at)
            at = to
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
        #: Byte offsets of each word in `data`.
        self.first = np.concatenate(firsts) if firsts else np.zeros(0, dtype=np.int64)
        self.end = np.concatenate(ends) if ends else np.zeros(0, dtype=np.int64)
        self.bounds = np.searchsorted(self.first, self.offsets)

    def _cut(self, at: int) -> int:
        """Where a piece from `at` ends: behind white space, at a row's end, or behind a longer word."""
        to = at + PIECE_BYTES
        while to < len(self.data):
            spaces = np.flatnonzero(self.blank[self.data[at:to]])
            row = self.offsets[np.searchsorted(self.offsets, to, side="right") - 1]
            best = max(int(row), at + int(spaces[-1]) + 1 if len(spaces) else at)
            if best > at:
                return best
            to += PIECE_BYTES
        return len(self.data)

    def row(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]

    def rows(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def grams(words: np.ndarray, n: int, places: tuple[int, ...] | None = None) -> np.ndarray:
    """Hash of each run of `n` words, or of the words at `places` in it."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, n, dtype=np.uint64)
    for k in places or range(n):
        total *= np.uint64(_BASE)
        total += words[k : k + count]
    return mix(total)


def groups(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each has about `size` bytes of text, or one longer row."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64)
        whole, at = np.cumsum(lengths), 0
        while at < len(lengths):
            before = whole[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(whole, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def run_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from `start` up to `end`, for many ranges of any length."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=total[1:])
    value = (total[end] - total[start]) * _power(_INVERSE, len(words) + 1)[start]
    return mix(value + (end - start).astype(np.uint64))
