"""Metrics, feature statistics and selection on hand-checkable made-up rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarebird.operators import features as FE
from rarebird.operators import metrics as M
from rarebird.operators import profile as P
from rarebird.operators.ordering import ordered_prefix
from rarebird.plans import preparation


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [("m", 1, 0, 0.1), ("m", 2, 0, 0.4), ("m", 3, 1, 0.35), ("m", 4, 1, 0.8)]
    return spark.createDataFrame(rows, "model string, id long, fraud_bool int, score double")


def test_auc_and_average_precision(tiny):
    assert M.roc_auc(tiny, ["model"]).collect()[0]["roc_auc"] == pytest.approx(0.75)
    assert M.average_precision(tiny, ["model"]).collect()[0]["average_precision"] == pytest.approx(5 / 6)
    rev = tiny.withColumn("score", -F.col("score"))
    assert M.roc_auc(rev, ["model"]).collect()[0]["roc_auc"] == pytest.approx(0.25)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("m", 1, 0, 0.2), ("m", 2, 0, 0.3)], "model string, id long, fraud_bool int, score double")
    assert M.roc_auc(df, ["model"]).collect()[0]["roc_auc"] is None


def test_roc_thinning_and_threshold(spark):
    # Scores 6..1 with labels giving collinear runs; ties included.
    rows = [("m", i, lab, s) for i, (lab, s) in enumerate([(1, .9), (1, .8), (1, .7), (0, .6), (0, .6), (0, .5), (1, .4), (0, .3)])]
    df = spark.createDataFrame(rows, "model string, id long, fraud_bool int, score double")
    pts = sorted((r.point, r.fp, r.tp) for r in M.roc_points(df, ["model"]).collect())
    # Unthinned: (1:0,1) (2:0,2) (3:0,3) (4:2,3) (5:3,3) (6:3,4) (7:4,4); point 2 is collinear.
    assert pts == [(0, 0, 0), (1, 0, 1), (3, 0, 3), (4, 2, 3), (5, 3, 3), (6, 3, 4), (7, 4, 4)]
    all_pts = M.roc_points(df, ["model"], thin=False)
    assert all_pts.count() == 8
    chosen = M.threshold_at_fpr(M.roc_points(df, ["model"]), ["model"], 0.25).collect()[0]
    # FPR 0 (origin, points 1, 3) and 0.5 (point 4) are equally far from 0.25; the
    # origin's null threshold counts as the highest, so it wins.
    assert chosen["point"] == 0 and chosen["threshold"] is None
    near = M.threshold_at_fpr(M.roc_points(df, ["model"]), ["model"], 0.3).collect()[0]
    assert near["point"] == 4 and near["threshold"] == pytest.approx(0.6)


def test_equally_near_rates_take_the_higher_threshold(spark):
    # In doubles, 0.06 seems nearer to 0.05 than 0.04 does.
    points = spark.createDataFrame(
        [("m", 1, 0.9, 4, 5, 0.04, 0.5), ("m", 2, 0.8, 6, 6, 0.06, 0.6)],
        "model string, point int, threshold double, fp long, tp long, fpr double, tpr double",
    )
    assert M.threshold_at_fpr(points, ["model"]).collect()[0]["point"] == 1


def test_binary_metrics_from_counts(spark):
    conf = spark.createDataFrame([(2148, 1377, 26196, 609)], "tp long, fp long, tn long, fn long")
    r = M.with_rates(conf).collect()[0]
    assert round(r["recall"], 4) == 0.7791
    assert round(r["precision"], 4) == 0.6094
    assert round(r["f1"], 4) == 0.6839
    rep = {x["label"]: x for x in M.classification_report(conf, []).collect()}
    assert rep["accuracy"]["precision"] is None
    assert rep["1"]["support"] == 2757 and rep["0"]["support"] == 27573


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, None), (6, float("nan"))], "id long, v double")
    d = P.describe_numeric(df, ["v"]).collect()[0]
    assert (d["q1"], d["median"], d["q3"]) == (1.75, 2.5, 3.25)
    assert d["count"] == 4 and d["min"] == 1.0 and d["max"] == 4.0


def test_ordered_prefix_spans_partitions(spark):
    rng = np.random.default_rng(0)
    vals = rng.integers(0, 50, 2000)
    df = spark.createDataFrame([(int(i), int(i % 2), float(v)) for i, v in enumerate(vals)], "id long, g int, v double")
    out = ordered_prefix(df.withColumn("one", F.lit(1)), ["g"], [F.col("v"), F.col("id")], sums=["one"], num_partitions=7)
    for r in out.collect():
        assert r["idx"] == r["one_cum"]
    assert out.groupBy("g").agg(F.max("idx").alias("m"), F.count(F.lit(1)).alias("n")).where("m != n").count() == 0


def test_scaling_and_vocabulary(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, "b"), (2, 2.0, 5.0, "b"), (3, 3.0, 5.0, "c"), (4, None, 5.0, "a")],
                               "id long, x double, k double, s string")
    mm = FE.minmax_exprs(df, ["x", "k"])
    got = df.select("id", mm["x"].alias("x"), mm["k"].alias("k")).orderBy("id").collect()
    assert [r["x"] for r in got] == [0.0, 0.5, 1.0, None]
    assert [r["k"] for r in got] == [0.5] * 4
    st = FE.standard_exprs(df, ["x", "k"])
    z = df.select(st["x"].alias("x"), st["k"].alias("k")).collect()
    assert sorted(r["x"] for r in z if r["x"] is not None) == [-1.0, 0.0, 1.0]
    assert {r["k"] for r in z} == {0.0}
    vocab = {r["value"]: r["index"] for r in FE.vocabulary(df, ["s"]).collect()}
    assert vocab == {"b": 0, "a": 1, "c": 2}


def _mi_by_sorting(x, y, k=3):
    """Kraskov-style estimate by full sorting, for comparison."""
    from math import log

    def psi(n):
        return -0.5772156649015329 + sum(1.0 / i for i in range(1, n))

    n = len(x)
    r = np.empty(n); kc = np.empty(n, dtype=int); nc = np.empty(n, dtype=int)
    for c in np.unique(y):
        idx = np.where(y == c)[0]
        kk = min(k, len(idx) - 1)
        for i in idx:
            d = np.sort(np.abs(x[idx] - x[i]))[1:]
            r[i] = d[kk - 1]
            kc[i] = kk
            nc[i] = len(idx)
    m = np.array([np.sum(np.abs(x - x[i]) < r[i]) for i in range(n)])
    del log
    return max(0.0, psi(n) + np.mean([psi(v) for v in kc]) - np.mean([psi(v) for v in nc]) - np.mean([psi(v) for v in m]))


def test_best_features_are_found_without_counting_many_values(spark, sf001, monkeypatch):
    counted, count = [], F.count_distinct

    def noted(value):
        counted.append(str(value))
        return count(value)

    monkeypatch.setattr(F, "count_distinct", noted)
    best = preparation.best_chi2_features(spark, sf001).collect()
    assert sorted(r["rank"] for r in best) == list(range(1, 16))
    assert counted and not any("session_length_in_minutes" in value for value in counted)
