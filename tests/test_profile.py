"""Column statistics from one table of value counts, on a small made-up table with odd values."""

from __future__ import annotations

import math
import statistics
from datetime import datetime

import numpy as np

from rarebird.operators import profile as P

NAN = float("nan")
ROWS = [
    (2**53, 1.5, 7, "a", datetime(2026, 1, 1), None), (2**53 + 1, NAN, 7, "A", datetime(2026, 1, 1), None), (3, None, 9, None, None, None),
    (3, -0.0, None, "a", datetime(2026, 1, 1, 0, 0, 0, 1), None), (4, 0.0, 9, "", None, None), (5, 1e9 + 0.25, 8, " a", None, None), (5, 1e9, 8, "a", None, None),
]
SCHEMA = "big long, x double, n int, text string, at timestamp_ntz, nothing double"


def test_summary_equals_plain_statistics(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    found = {r.column_name: r for r in P.column_summary(P.value_table(df, df.columns)).collect()}
    assert set(found) == set(df.columns)
    for i, name in enumerate(df.columns):
        values = [r[i] for r in ROWS]
        given = [v for v in values if v is not None]
        whole = [v for v in given if not (isinstance(v, float) and math.isnan(v))]
        row = found[name]
        assert (row["rows"], row["non_null"], row["missing"], row["distinct_values"]) == (len(ROWS), len(given), len(ROWS) - len(whole), len(set(whole)))
        if name in ("text", "at", "nothing"):
            assert row["mean"] is row["std"] is row["q1"] is row["min"] is None
        else:
            assert math.isclose(row["mean"], statistics.fmean(whole)) and math.isclose(row["std"], statistics.stdev(whole))
            assert np.allclose([row[c] for c in ("min", "q1", "median", "q3", "max")], np.percentile(np.array(whole, float), [0, 25, 50, 75, 100]))


def test_one_value_has_no_deviation(spark):
    row = P.describe_numeric(spark.createDataFrame([(1, 2.0), (None, NAN)], "a int, b double"), ["b", "a"]).orderBy("_pos").collect()
    assert [(r["column_name"], r["count"], r["mean"], r["std"], r["q1"]) for r in row] == [("b", 1, 2.0, None, 2.0), ("a", 1, 1.0, None, 1.0)]


def test_values_are_counted_one_column_at_a_time(spark, capsys):
    rows = [(i, i % 9, i % 10, None if i % 4 else 2.5, math.nan if i % 3 else float(i), str(i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "a long, b int, c int, d double, e double, f string")
    counts = P.distinct_counts(df)
    assert {r.column_name: r.distinct_values for r in counts.collect()} == {"a": 60, "b": 9, "c": 10, "d": 1, "e": 20, "f": 2}
    counts.explain()
    assert "Expand" not in capsys.readouterr().out


def test_only_few_valued_columns_are_counted(spark):
    df = spark.createDataFrame([(i, i % 9, i % 10, None, 1.0 if i % 2 else math.nan) for i in range(3000)], "a long, b int, c int, d int, e double")
    assert P.few_valued(df, df.columns) == {"b": 9, "d": 0, "e": 1}
    assert P.numeric_by_cardinality(df, df.columns) == ["a", "c"]
    assert P.few_valued(df, []) == P.few_valued(df, ["a"]) == {}


def test_density_sums_the_kernels_of_all_values(spark, monkeypatch):
    monkeypatch.setattr(P, "KERNEL_VALUES", 7)
    random = np.random.default_rng(8)
    x, y = random.normal(size=90).round(1), random.integers(0, 2, 90)
    df = spark.createDataFrame([(int(b), float(a), 1.0) for a, b in zip(x, y, strict=True)], "y int, x double, same double")
    found = P.class_density(df, ["x", "same"], "y", points=20).collect()
    assert len(found) == 40
    for r in found:
        own = x[y == r.y]
        h = own.std(ddof=1) * len(own) ** -0.2
        at = own.min() - 3 * h + r.point * (own.max() - own.min() + 6 * h) / 19
        assert r.feature == "x" and math.isclose(r.x, at, abs_tol=1e-9)
        assert math.isclose(r.density, np.exp(-0.5 * ((at - own) / h) ** 2).sum() / (len(own) * h * math.sqrt(2 * math.pi)), rel_tol=1e-9)
