"""Words, lines and their 64-bit hashes for many texts at once, straight from Arrow buffers.

A word is a run of bytes other than the six ASCII white-space characters, so
every other character, of any language, belongs to a word.  All functions work on
chunks of a few hundred kilobytes: memory stays bounded however many texts a
batch holds (one longer text is a chunk of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A polynomial hash modulo 2**64: an odd base has an inverse, so the hash of any
# stretch follows from one running sum over the whole chunk.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 8 * CHUNK_BYTES:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Chunk:
    """Some texts of a batch: rows ``first`` up to ``first + len(starts) - 1``, their bytes joined."""

    first: int
    data: np.ndarray
    starts: np.ndarray  # byte offset of each text, then the end of the last

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut an Arrow string column into chunks of whole texts; null counts as empty."""
    done = 0
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if array.null_count:
            array = array.fill_null(b"" if pa.types.is_binary(array.type) or pa.types.is_large_binary(array.type) else "")
        if not len(array):
            continue
        wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[array.offset : array.offset + len(array) + 1].astype(np.int64)
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(array):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
            yield Chunk(done + row, raw[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
            row = stop
        done += len(array)


class Hasher:
    """Hashes of any stretches ``[start, end)`` of a chunk's bytes."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        table = _FOLDED if fold_case else _EXACT
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(table[data] * _power_table(_BASE, len(data))[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of a chunk in order: byte stretches and, for each text, the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(chunk: Chunk) -> Words:
    inside = np.zeros(len(chunk.data) + 1, dtype=bool)
    np.logical_not(_SPACE[chunk.data], out=inside[:-1])
    before = np.zeros(len(chunk.data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    # A text's first byte never continues the text before it.
    begins, ends = inside & ~before, before & ~inside
    edges = chunk.starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(chunk.data))]
    joined = edges[inside[edges] & before[edges]]
    begins[joined] = True
    ends[joined] = True
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, chunk.starts))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` values that stays within one text: positions of the runs, their hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    last = np.repeat(first[1:], np.diff(first))[:n]
    keep = np.arange(n) + size <= last
    return np.flatnonzero(keep), mix(total[keep])


def distinct_in_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``(row, value)`` pairs, sorted by row, then value."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    keep = np.ones(len(rows), dtype=bool)
    keep[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[keep], values[keep]
