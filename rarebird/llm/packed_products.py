"""Exact integer products of vectors, several candidates to a multiplication.

Components of ``f`` candidates become one wide integer: the first candidate's in the
lowest field, the next one's a fixed number of bits higher, and so on.  Multiplying it
by an anchor's component and adding up over components gives all ``f`` products at
once, each in its own field (Kronecker's substitution).  By Cauchy and Schwarz no sum,
partial ones included, exceeds the product of the largest norms, which sets the width
of a field.  A bias of that size makes every field positive, so none borrows from the
next.  The wide integers stay below 2**53, where floating-point matrix products are
exact in any order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

EXACT = 1 << 53
ANCHORS = 256
WIDEST = 2048
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def largest_square(vectors: np.ndarray) -> int:
    return int(np.einsum("ij,ij->i", vectors, vectors, dtype=np.int64).max(initial=0))


class Candidates:
    """Candidates' integer vectors, packed for products with anchors of at most the given squared norm."""

    def __init__(self, vectors: np.ndarray, anchor_square: int):
        self.n = len(vectors)
        self.bound = math.isqrt(largest_square(vectors) * anchor_square) + 1
        self.bits = (2 * self.bound).bit_length()
        self.fields = 1
        while self.bits * self.fields < 63 and self._reach(self.fields + 1) < EXACT:
            self.fields += 1
        self.width = -(-self.n // self.fields)
        # Beyond 2**53 not even one product is exact in floating point.
        self.type = np.float64 if self._reach(1) < EXACT else np.int64
        self.packed = np.zeros((vectors.shape[1], self.width), self.type)
        for field in range(self.fields):
            part = vectors[field * self.width : (field + 1) * self.width]
            self.packed[:, : len(part)] += part.T * self.type(1 << (self.bits * field))

    def _reach(self, fields: int) -> int:
        return self.bound * sum(1 << (self.bits * i) for i in range(fields))

    def products(self, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of all anchors with stretches of candidates: the first one's index, then a column for each."""
        anchors = anchors.astype(self.type)
        start, width = 0, 64
        while start < self.width:
            stop = min(start + width, self.width)
            wide = anchors @ self.packed[:, start:stop]
            if self.fields == 1:
                yield start, wide.astype(np.int64)
            else:
                wide = wide.astype(np.int64) + self._reach(self.fields)
                for field in range(self.fields):
                    score = (wide >> (self.bits * field)) & ((1 << self.bits) - 1)
                    first = field * self.width + start
                    yield first, score[:, : max(self.n - first, 0)] - self.bound
            # Later stretches are wider: by then few scores still matter.
            start, width = stop, min(2 * width, WIDEST)


def best_in_ranges(
    anchors: np.ndarray, low: np.ndarray, high: np.ndarray, candidates: Candidates, order: np.ndarray, most: int,
    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and range of scores, the ``most`` best allowed candidates whose score lies in it.

    ``low`` and ``high`` have a row for each anchor and a column for each range.  Ties go to
    the smaller ``order``.  Returns anchor, range, candidate and score of each match.
    """
    found = [(np.zeros(0, np.int64),) * 4]
    for first in range(0, len(anchors), ANCHORS):
        part = slice(first, first + ANCHORS)
        found += [(a + first, r, c, s) for a, r, c, s in _best(anchors[part], low[part].copy(), high[part], candidates, order, most, lambda a, c, f=first: allowed(a + f, c))]
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _best(anchors, low, high, candidates, order, most, allowed):
    anchor, candidate, score = (np.zeros(0, np.int64) for _ in range(3))
    for first, scores in candidates.products(anchors):
        # ``low`` rises to the last place of each range, so that only few scores are looked at.
        row, column = np.nonzero((scores >= low.min(axis=1)[:, None]) & (scores <= high.max(axis=1)[:, None]))
        keep = allowed(row, column + first)
        row, column = row[keep], column[keep]
        if not len(row):
            continue
        anchor, candidate, score = np.append(anchor, row), np.append(candidate, column + first), np.append(score, scores[row, column])
        by = np.lexsort((order[candidate], -score, anchor))
        anchor, candidate, score = anchor[by], candidate[by], score[by]
        wanted = np.zeros(len(anchor), bool)
        for r in range(low.shape[1]):
            at = _leading(anchor, score, low[:, r], high[:, r], most)
            wanted[at] = True
            full = np.flatnonzero(np.bincount(anchor[at], minlength=len(anchors)) == most)
            last = at[np.searchsorted(anchor[at], full, side="right") - 1]
            low[full, r] = score[last]
        anchor, candidate, score = anchor[wanted], candidate[wanted], score[wanted]
    for r in range(low.shape[1]):
        at = _leading(anchor, score, low[:, r], high[:, r], most)
        yield anchor[at], np.full(len(at), r), candidate[at], score[at]


def _leading(anchor: np.ndarray, score: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> np.ndarray:
    """Of rows sorted by anchor, the first ``most`` of each anchor within its range."""
    at = np.flatnonzero((score >= low[anchor]) & (score <= high[anchor]))
    start = np.searchsorted(anchor[at], anchor[at])
    return at[np.arange(len(at)) - start < most]
