"""Forests grown to purity: exact cuts against a search of all, and the laws of their scores and importances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarebird.operators import forest as FO

ROWS = "id long, label int, features array<double>"


def test_exact_cut_is_the_best_of_all():
    random = np.random.default_rng(1)
    for _ in range(300):
        n = int(random.integers(2, 30))
        x, y, w = random.integers(0, 8, n) / 2, (random.random(n) < 0.3).astype(float), random.integers(1, 4, n).astype(float)
        if y.min() == y.max():
            continue
        tries = [
            sum(FO.impurity(w[side].sum(), (w * y)[side].sum()) for side in (x < cut, x >= cut)) for cut in np.unique(x)[1:]
        ]
        found = FO._exact_cut(x, w, w * y, y == float(2 * (w * y).sum() <= w.sum()))
        if not tries:
            assert found is None
        else:
            total, cut = found
            assert math.isclose(total, min(tries), abs_tol=1e-9)
            assert math.isclose(total, sum(FO.impurity(w[s].sum(), (w * y)[s].sum()) for s in (x < cut, x >= cut)), abs_tol=1e-9)


@pytest.mark.parametrize("node_rows", [100, 250_000])
@pytest.mark.parametrize("random_cuts", [False, True])
def test_trees_are_pure_and_repeat_themselves(spark, monkeypatch, node_rows, random_cuts):
    monkeypatch.setattr(FO, "NODE_ROWS", node_rows)
    random = np.random.default_rng(2)
    x = random.integers(0, 30, (900, 4)) / 10
    x[:, 3] = 1.0
    y = ((x[:, 0] > 1.5) ^ (random.random(900) < 0.1)).astype(int)
    rows = [(i, int(b), [math.nan if v == 0 else float(v) for v in a]) for i, (a, b) in enumerate(zip(x, y, strict=True))]
    table = spark.createDataFrame(rows, ROWS)
    params = FO.ForestParams(n_trees=5, candidates=2, random_cuts=random_cuts, bootstrap=False, seed=3)
    forest = FO.fit_forest(table, params, "id", "label")
    scores = {r.id: r.score for r in FO.score_forest(table, forest, "id", ["id"]).collect()}
    classes = {}
    for a, b in zip(x, y, strict=True):
        classes.setdefault(tuple(a), []).append(int(b))
    assert all(math.isclose(scores[i], np.mean(classes[tuple(a)]), abs_tol=1e-9) for i, a in enumerate(x))
    found = FO.importances(forest)
    assert found[3] == 0 and found[0] == max(found) and math.isclose(sum(found), 1)
    again = FO.fit_forest(table.repartition(3), params, "id", "label")
    assert {r.id: r.score for r in FO.score_forest(table, again, "id", ["id"]).collect()} == scores


def test_one_class_and_equal_rows_stay_whole(spark):
    params = FO.ForestParams(n_trees=2, bootstrap=False)
    one = spark.createDataFrame([(i, 0, [float(i)]) for i in range(4)], ROWS)
    assert {r.score for r in FO.score_forest(one, FO.fit_forest(one, params, "id", "label"), "id", ["id"]).collect()} == {0.0}
    same = spark.createDataFrame([(i, i % 4 == 0, [1.0]) for i in range(8)], "id long, label boolean, features array<double>")
    forest = FO.fit_forest(same, params, "id", "label")
    assert {r.score for r in FO.score_forest(same, forest, "id", ["id"]).collect()} == {0.25}
    assert FO.importances(forest) == [0.0]


def test_large_tables_are_sent_to_a_few_trees_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(FO, "NODE_ROWS", 200)
    random = np.random.default_rng(4)
    table = spark.createDataFrame([(i, int(random.random() < 0.3), random.random(3).tolist()) for i in range(600)], ROWS)
    params = FO.ForestParams(n_trees=5, candidates=2, seed=3)
    sent, deal = [], FO._dealt

    def dealt(*given):
        rows = deal(*given)
        sent.append(rows.count())
        return rows

    monkeypatch.setattr(FO, "_dealt", dealt)
    at_once = FO.importances(FO.fit_forest(table, params, "id", "label"))
    assert len(sent) == 1 and sent.pop() < 0.7 * 5 * 600  # rows outside a tree's sample stay where they are
    monkeypatch.setattr(FO, "SENT_ROWS", 1200)
    assert FO.importances(FO.fit_forest(table, params, "id", "label")) == pytest.approx(at_once)
    assert len(sent) == 3 and max(sent) <= 1200


def test_rows_travel_to_large_trees_in_few_records(spark):
    values = np.random.default_rng(6).random((2000, 3))
    table = spark.createDataFrame([(i, i % 2, v.tolist()) for i, v in enumerate(values)], ROWS).select("id", F.col("label").cast("double"), "features")
    top = FO.Tree()
    top.add()
    top.split(0, 1, 0, 0.5)
    params = FO.ForestParams(n_trees=1, bootstrap=False)
    sent = FO._packed(table.coalesce(1), [top], params, [0]).toArrow()
    assert sent.num_rows == 2
    for record in range(2):
        columns, y, ids = FO._unpacked(sent.slice(record, 1))
        assert np.array_equal(ids, np.flatnonzero((values[:, 1] >= 0.5) == (sent["branch"][record].as_py() == 2)))
        assert np.array_equal(columns.T, values[ids]) and np.array_equal(y, ids % 2)


def test_rows_to_be_scored_meet_a_few_trees_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(FO, "NODE_ROWS", 200)
    random = np.random.default_rng(7)
    table = spark.createDataFrame([(i, int(random.random() < 0.2), random.random(3).tolist()) for i in range(600)], ROWS)
    forest = FO.fit_forest(table, FO.ForestParams(n_trees=5, candidates=2, seed=3), "id", "label")
    at_once = {r.id: r.score for r in FO.score_forest(table, forest, "id", ["id"]).collect()}
    assert len(at_once) == 600 and min(at_once.values()) == 0 and max(at_once.values()) <= 1
    sent, packed = [], FO._packed

    def kept(rows, tops, params, trees):
        sent.append(list(trees))
        return packed(rows, tops, params, trees)

    monkeypatch.setattr(FO, "_packed", kept)
    monkeypatch.setattr(FO, "SENT_ROWS", 1200)
    assert {r.id: r.score for r in FO.score_forest(table, forest, "id", ["id"]).collect()} == pytest.approx(at_once)
    assert sent == [[0, 1], [2, 3], [4]]
