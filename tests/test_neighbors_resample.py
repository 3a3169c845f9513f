"""Neighbour search and rebalancing against brute force and hand cases (made-up points)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest


def _points(spark, xs, labels=None):
    rows = [(i + 1, int(labels[i]) if labels is not None else 0, [float(v) for v in x]) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "id long, label int, features array<double>")


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4))
    x[10] = x[11]  # an exact duplicate pair
    x[20] = x[21] = x[22]
    return x


def test_indicator_names_that_differ_by_case_stay_apart(spark, tmp_path):
    from rarebird.operators.features import dummy_columns, unique_names

    assert unique_names(["a_X", "a_x", "a_x__2"]) == ["a_X", "a_x__3", "a_x__2"]
    df = spark.createDataFrame([(1, "WEB"), (2, "web"), (3, None)], "id long, source string")
    out = dummy_columns(df, ["source"])
    out.write.parquet(str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0), (2, 0, 1), (3, 0, 0)]
    assert out.columns == ["id", "source_WEB", "source_web__2"]
