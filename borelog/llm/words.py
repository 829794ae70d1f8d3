"""Words, lines and their hashes for a block of texts, without a loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. ``TextBlock`` finds all words of many texts at once
on their UTF-8 bytes and hashes any byte range by prefix sums of a Rabin-Karp
polynomial modulo 2**64; ``window_hashes`` does the same over sequences of word
hashes. ``blocks`` cuts Arrow batches into pieces of bounded size, so memory in
a task does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        both = []
        for base in (_BASE, _INVERSE):
            p = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers = tuple(both)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finalizer (xor-shift and multiply); each ``salt`` gives another hash."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _prefix(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], dtype=np.uint64, out=out[1:])
    return out


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every ``length`` consecutive values, by start position."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    s = _prefix(values)
    return (s[length:] - s[:n]) * powers(n)[1]


class TextBlock:
    """The words of an Arrow string array; a NULL text has none.

    ``start`` and ``end`` are byte positions in ``data``, ``first`` the index of
    each text's first word (one entry more than there are texts)."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[at[0]:at[-1]]
        if lower:
            capital = (self.data >= 65) & (self.data <= 90)
            self.data = self.data + capital.astype(np.uint8) * np.uint8(32)
        self.offsets = at - at[0]
        inside = ~WHITE_SPACE[self.data]
        breaks = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[breaks] = inside[breaks]
        closes[:-1] &= ~inside[1:]
        closes[breaks - 1] = inside[breaks - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``."""
        if self._sums is None:
            self._sums = _prefix(self.data.astype(np.uint64) + np.uint64(1))
        if not len(start):
            return np.zeros(0, np.uint64)
        h = (self._sums[end] - self._sums[start]) * powers(len(self.data) + 1)[1][start]
        return mix(h, 1)

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each word position belongs to."""
        return np.searchsorted(self.first, positions, side="right") - 1

    def words(self, i: int) -> list[bytes]:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes().split()


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices holding at most ``most`` bytes of
    ``column``, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(total):
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def segment_any(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of set flags in each segment ``first[i]:first[i+1]``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
