"""Partition the space of a sample's vectors by who is whose neighbour, and learn to tell the partition.

The sample's neighbour graph is cut into parts of equal size that keep neighbours
together: every vector moves to the part that holds most of its neighbours, those that
gain most first, as long as the part has room.  A softmax classifier then learns from the
graph in which parts a vector's neighbours lie, so that any vector can be placed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 20
SLACK = 1.03  # by how much a part may exceed its share


def unit(vectors: np.ndarray) -> np.ndarray:
    """The directions of the vectors; scaled by the largest component first, so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_parts(one: np.ndarray, other: np.ndarray, n: int, parts: int, seed: int = 0) -> np.ndarray:
    """The part of each of ``n`` nodes of the graph with edges ``one``-``other``."""
    random = np.random.default_rng(seed)
    part, limit = random.permutation(n) % parts, int(np.ceil(SLACK * n / parts))
    for _ in range(ROUNDS):
        near = np.bincount(one * parts + part[other], minlength=n * parts) + np.bincount(other * parts + part[one], minlength=n * parts)
        near = near.reshape(n, parts) + 1e-3 * random.random((n, parts))
        near[np.arange(n), part] += 0.5
        room, left, part = np.full(parts, limit), np.arange(n), np.zeros(n, np.int64)
        while len(left):
            open_parts = np.where(room > 0, near[left], -1.0)
            wish = open_parts.argmax(axis=1)
            order = np.lexsort((-open_parts[np.arange(len(left)), wish], wish))
            wish, left = wish[order], left[order]
            placed = np.arange(len(left)) - np.searchsorted(wish, wish) < room[wish]
            part[left[placed]] = wish[placed]
            room -= np.bincount(wish[placed], minlength=parts)
            left = left[~placed]
    return part


@dataclass
class Router:
    """Tells how probable each part is for a vector."""

    weights: np.ndarray
    bias: np.ndarray

    def preference(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        wide = np.zeros((len(vectors), len(self.weights)))
        width = min(wide.shape[1], vectors.shape[1])
        wide[:, :width] = unit(vectors)[:, :width]
        return np.argsort(-(wide @ self.weights + self.bias), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, one: np.ndarray, other: np.ndarray, parts: int, seed: int = 0, passes: int = 15, rate: float = 0.01) -> Router:
    """Cut the graph and learn, by Adam steps, where a vector and its neighbours lie."""
    n, random = len(vectors), np.random.default_rng(seed)
    part = balanced_parts(one, other, n, parts, seed)
    target = np.bincount(one * parts + part[other], minlength=n * parts).reshape(n, parts).astype(float)
    target[np.arange(n), part] += np.maximum(target.sum(axis=1), 1)
    target /= target.sum(axis=1, keepdims=True)
    inputs = np.column_stack([unit(vectors), np.ones(n)])
    weights = np.zeros((inputs.shape[1], parts))
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(passes):
        for batch in np.array_split(random.permutation(n), max(n // 256, 1)):
            score = inputs[batch] @ weights
            share = np.exp(score - score.max(axis=1, keepdims=True))
            gradient = inputs[batch].T @ (share / share.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
            step += 1
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Router(weights[:-1], weights[-1])
