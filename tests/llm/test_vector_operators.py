"""Hard negatives and nearest vectors against brute force, on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarebird.llm import vector_cells
from rarebird.llm.hard_negatives import mine_hard_negatives
from rarebird.llm.learned_partitions import balanced_parts
from rarebird.llm.nearest_vectors import nearest_vectors
from rarebird.llm.packed_products import Candidates, largest_square

VECTORS = "vec_id long, label int, embedding array<float>, vector string, row string, part string, score string"
NAN, INF = float("nan"), float("inf")
#: Missing labels, ids and vectors, components that are null or not finite, zeros, a short vector, and repeated rows.
ODD = [
    (900, None, [1.0] * 6), (None, 1, [1.0] * 6), (901, 1, None), (902, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, 1, [NAN] * 6), (904, 1, [INF] + [0.0] * 5),
    (905, 1, [0.0] * 6), (910, 1, [0.5, 0.5]), (915, 2, [0.25] * 6), (915, 2, [0.25] * 6), (916, 2, []),
]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", None, "x", "x") for row in rows], VECTORS)


def random_rows(seed: int, n: int, width: int = 6) -> list[tuple]:
    random = np.random.default_rng(seed)
    # Few distinct components, so that ties are common.
    return [(i, int(random.integers(3)), [float(x) for x in np.round(random.normal(size=width), 1)]) for i in range(n)]


def taking_part(rows, width: int = 6):
    kept = [r for r in rows if r[0] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    values = np.array([r[2] + [0.0] * (width - len(r[2])) for r in kept], dtype=np.float32).astype(np.float64)
    return np.array([r[0] for r in kept]), [r[1] for r in kept], values


@pytest.mark.parametrize(("block", "scale"), [(1 << 16, 256), (40, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, scale):
    monkeypatch.setattr(vector_cells, "BLOCK", block)
    rows = random_rows(1, 300) + ODD
    ids, labels, values = taking_part(rows)
    whole = np.floor(scale * values).astype(int)
    expected = []
    for i in (i for i in range(len(ids)) if ids[i] % 5 == 0 and labels[i] is not None):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if labels[j] is not None]
        for p in [j for j in order if j != i and labels[j] == labels[i]][:4]:
            fitting = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            expected += [(ids[i], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(fitting[:2])]
    got = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0, positives=4, negatives=2, scale=scale)
    assert sorted(map(tuple, got.collect())) == sorted(tuple(map(int, row)) for row in expected)
    assert len(expected) > 200


def test_hard_negatives_of_few_rows(spark):
    anchor = F.col("vec_id") == 0
    assert mine_hard_negatives(table(spark, []), anchor).count() == 0
    assert mine_hard_negatives(table(spark, [(0, 1, [1.0]), (1, 2, [0.9])]), anchor).count() == 0  # no positive
    assert mine_hard_negatives(table(spark, [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9])]), anchor).count() == 1


@pytest.mark.parametrize("largest", [1, 30, 300, 1 << 20, 1 << 25])
def test_packed_products_are_exact(largest):
    random = np.random.default_rng(largest)
    anchors, rows = random.integers(-largest, largest + 1, (5, 64)), random.integers(-largest, largest + 1, (1_001, 64))
    rows[0], anchors[0] = largest, -largest
    packed = Candidates(rows, largest_square(anchors))
    scores = np.zeros((5, len(rows)), np.int64)
    for first, part in packed.products(anchors):
        scores[:, first : first + part.shape[1]] = part
    assert (scores == anchors @ rows.T).all()
    assert packed.fields > 1 or largest > 300


def test_nearest_vectors_reach_the_wanted_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "BLOCK", 500)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    values = (centres[random.integers(12, size=3_000)] + 0.5 * random.normal(size=(3_000, 16))).astype(np.float32)
    found = nearest_vectors(table(spark, [(i, None, v.tolist()) for i, v in enumerate(values)]), F.col("vec_id") % 10 == 0, most=10, parts=16, recall=0.95).toPandas()
    exact = values.astype(np.float64)
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        scores = exact @ exact[query]
        assert rows["rank"].tolist() == list(range(1, 11)) and query not in set(rows["vec_id"])
        assert np.allclose(rows["score"], scores[rows["vec_id"]], rtol=1e-12)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(rows["vec_id"]))
    assert hits >= 0.9 * 10 * 300


def test_nearest_of_odd_rows_and_ties(spark):
    rows = random_rows(4, 60) + ODD
    ids, _, values = taking_part(rows)
    part = values.any(axis=1)
    ids, values = ids[part], values[part]
    got = nearest_vectors(table(spark, rows), F.col("vec_id") % 15 == 0, most=5).collect()
    expected = []
    for i in np.flatnonzero(ids % 15 == 0):
        scores = (values * values[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        expected += [(int(ids[i]), rank + 1, int(ids[j]), scores[j]) for rank, j in enumerate(order)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert nearest_vectors(table(spark, []), F.col("vec_id") == 0).count() == 0


def test_parts_are_balanced_and_keep_neighbours_together():
    n = 600
    one = np.arange(n)
    part = balanced_parts(np.tile(one, 4), np.concatenate([(one + d) % n for d in (1, 2, 3, 4)]), n, 6)
    assert np.bincount(part).max() <= 103
    assert (part == part[(one + 1) % n]).mean() > 0.6
