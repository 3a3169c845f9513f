"""Model comparison, calibration and trailing counts against plain loops, and the comparison against SQL."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from statistics import variance

import pytest

from rarebird.operators.calibration import calibrate, fit_calibration
from rarebird.operators.metrics import auc_differences
from rarebird.operators.velocity import trailing_counts
from rarebird.plans import model_choice
from rarebird.session import work_path
from tests.helpers import assert_same, duck_rows, spark_rows

SCORED = "application_id long, model_name string, score double, fraud_bool int"


def made_up_scores(seed: int, models: str, n: int, frauds: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, m, round(rng.random() + 0.3 * (i < frauds), 1), int(i < frauds)) for m in models for i in range(n) if rng.random() < 0.9]


@pytest.mark.parametrize("frauds", [0, 1, 12])
def test_auc_differences_equal_plain_loops(spark, frauds):
    rows = made_up_scores(frauds, "xyz", 40, frauds)
    got = {(r.model_a, r.model_b): r for r in auc_differences(spark.createDataFrame(rows, SCORED), "application_id").collect()}
    assert set(got) == {("x", "y"), ("x", "z"), ("y", "z")}
    for (a, b), row in got.items():
        one, two = ({i: s for i, m, s, _ in rows if m == name} for name in (a, b))
        shared = sorted(set(one) & set(two))
        classes = [i for i in shared if i < frauds], [i for i in shared if i >= frauds]
        assert (row.n_pos, row.n_neg) == tuple(map(len, classes))
        if not classes[0]:
            assert row.auc_a is row.difference is row.std_error is row.low is None
            continue
        wins = lambda s, p, n: (s[p] > s[n]) + (s[p] == s[n]) / 2
        gaps = [[sum(wins(one, *sorted((i, j))) - wins(two, *sorted((i, j))) for j in other) / len(other) for i in mine] for mine, other in (classes, classes[::-1])]
        assert math.isclose(row.difference, sum(gaps[0]) / len(gaps[0]), abs_tol=1e-12)
        if len(classes[0]) < 2:
            assert row.std_error is row.high is None
        else:
            assert math.isclose(row.std_error, math.sqrt(sum(variance(g) / len(g) for g in gaps)), abs_tol=1e-12)


def test_model_differences_equal_sql(spark, duck, sf001):
    found = model_choice.model_differences(spark, sf001)
    assert_same(spark_rows(found), duck_rows(duck, model_choice.MODEL_DIFFERENCES_SQL, found.columns))


def test_calibration_is_the_best_rising_map(spark):
    rows = [(i, "small/one", s, y) for i, (s, y) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)])] + made_up_scores(5, "xy", 60, 20) + [(0, "lone", 0.5, 1)]
    scored, folder = spark.createDataFrame(rows, SCORED), work_path(spark, "calibration")
    names = fit_calibration(scored, folder)
    out = calibrate(scored, folder, names).collect()
    assert len(out) == len(rows)
    assert sorted(r.probability for r in out if r.model_name == "small/one") == [0, 0.5, 0.5, 1]
    for name in names:
        mine = [(s, y) for _, m, s, y in rows if m == name]
        seen = sorted({s for s, _ in mine})

        def share(low, high):
            inside = [y for s, y in mine if low <= s <= high]
            return sum(inside) / len(inside)

        expected = {s: max(min(share(a, b) for b in seen if b >= s) for a in seen if a <= s) for s in seen}
        assert all(math.isclose(r.probability, expected[r.score], abs_tol=1e-9) for r in out if r.model_name == name)
    assert calibrate(scored.limit(0), folder, []).count() == 0


def test_trailing_counts_equal_plain_loops(spark):
    start, rng = datetime(2026, 1, 1), random.Random(3)
    events = [(rng.choice([1, 1, 1, 2, None]), start + timedelta(hours=rng.randrange(60))) for _ in range(200)] + [(1, None)]
    frame = spark.createDataFrame(events, "branch long, at timestamp_ntz")
    for groups in ([], ["branch"]):
        rows = trailing_counts(frame, groups, "at", {"h6": "6 HOURS", "d1": "1 DAY"}).collect()
        assert len(rows) == len({(b if groups else 0, t) for b, t in events if t and (b or not groups)})
        for r in rows:
            for name, hours in (("h6", 6), ("d1", 24)):
                assert r[name] == sum(t is not None and r["at"] - timedelta(hours=hours) < t <= r["at"] and (not groups or b == r.branch) for b, t in events)
