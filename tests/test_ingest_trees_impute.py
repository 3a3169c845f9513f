"""Landing parser, boosted trees, imputation and splits on small made-up inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from rarebird.operators import sampling as S
from rarebird.operators.impute import apply_imputer, fit_iterative_imputer

SCHEMA = T.StructType([
    T.StructField("application_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("fraud_bool", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])


def _planted(spark, n=3000, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5))
    x[rng.random((n, 5)) < 0.05] = np.nan
    logit = 2.5 * np.nan_to_num(x[:, 0]) - 2.0 * np.nan_to_num(x[:, 1]) - 2.0
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "application_id long, fraud_bool int, features array<double>")


def _numpy_impute(x, max_iter=10, tol=1e-3):
    miss = np.isnan(x)
    out = np.where(miss, np.nanmean(x, axis=0), x)
    order = sorted((miss[:, j].sum(), j) for j in range(x.shape[1]) if miss[:, j].any())
    bound = tol * np.nanmax(np.abs(x))
    for _ in range(max_iter):
        prev = out.copy()
        for _, j in order:
            others = [k for k in range(x.shape[1]) if k != j]
            a = np.hstack([np.ones((x.shape[0], 1)), out[:, others]])
            beta = np.linalg.lstsq(a[~miss[:, j]], out[~miss[:, j], j], rcond=None)[0]
            out[miss[:, j], j] = a[miss[:, j]] @ beta
        if np.abs(out - prev)[miss].max() < bound:
            break
    return out


def test_imputer_matches_numpy(spark):
    rng = np.random.default_rng(3)
    z = rng.normal(size=(400, 1))
    x = np.hstack([z + 0.1 * rng.normal(size=(400, 1)), 2 * z + 0.1 * rng.normal(size=(400, 1)), rng.normal(size=(400, 1))])
    x[rng.random(x.shape) < 0.1] = np.nan
    rows = [(i, *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    model = fit_iterative_imputer(df, ["a", "b", "c"])
    got = np.array([[r.a, r.b, r.c] for r in apply_imputer(df, model, ["id"]).orderBy("id").collect()])
    assert np.allclose(got, _numpy_impute(x), atol=1e-8)


def test_splits_ignore_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 23 == 0).cast("int").alias("y"))
    a = {(r.k, r.part) for r in S.stratified_split(df, "k", "y").collect()}
    b = {(r.k, r.part) for r in S.stratified_split(df.repartition(13), "k", "y").collect()}
    assert a == b
    tests = [p for _, p in a if p == "test"]
    assert len(tests) == 1250
    folds = S.stratified_kfold(df, "k", "y", 5).groupBy("y", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in folds if r["y"] == cls]
        assert max(sizes) - min(sizes) <= 1
    over = S.random_oversample(df, "k", "y")
    counts = {r["y"]: r["count"] for r in over.groupBy("y").count().collect()}
    assert counts[0] == counts[1]
    under = S.random_undersample(df, "k", "y")
    counts = {r["y"]: r["count"] for r in under.groupBy("y").count().collect()}
    assert counts[0] == counts[1]
