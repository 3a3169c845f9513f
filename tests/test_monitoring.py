"""Drift between deliveries against plain loops, and error rates by group."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta

from rarebird.operators.drift import drift
from rarebird.plans import evaluation, jobs, monitoring
from rarebird.sources.tables import applications
from tests.helpers import assert_same, duck_rows, spark_rows

NAN = float("nan")
SCHEMA = "kind string, x double, n long, gone string, extra string"
OLD = [("a", 1.0, 1, None, ""), ("a", 2.0, 2, None, ""), ("b", 2.0, 3, None, ""), (None, NAN, 4, None, ""), ("A", 5.0, None, None, "")]
NEW = [("a", 2.0, 9, "v", ""), ("c", None, 9, "v", ""), ("c", 7.0, 2, None, "")]


def gap(one, other, numeric):
    one, other = ([v for v in side if v is not None and v == v] for side in (one, other))
    if not one or not other:
        return None
    values = set(one) | set(other)
    if numeric:
        return max(abs(sum(v <= x for v in one) / len(one) - sum(v <= x for v in other) / len(other)) for x in values)
    return sum(abs(one.count(v) / len(one) - other.count(v) / len(other)) for v in values) / 2


def test_drift_equals_plain_loops_either_way_round(spark):
    for old, new in ((OLD, NEW), (NEW, OLD), (OLD, OLD), (OLD, [])):
        got = {r.feature: r for r in drift(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), ["kind", "gone"], ["x", "n"]).collect()}
        assert set(got) == {"kind", "gone", "x", "n"}
        for i, name in enumerate(("kind", "x", "n", "gone")):
            a, b = ([r[i] for r in side] for side in (old, new))
            numeric, row = name in ("x", "n"), got[name]
            expected = gap(a, b, numeric)
            assert (row.distance is None) == (expected is None) and (expected is None or math.isclose(row.distance, expected, abs_tol=1e-12))
            for values, share in ((a, row.old_missing), (b, row.new_missing)):
                assert share == (sum(v is None or v != v for v in values) / len(values) if values else None)
            present = [v for v in b if v is not None]
            assert row.unseen == (None if numeric or not present else sum(v not in a for v in present) / len(present))


def test_errors_by_group_equal_sql_and_add_up(spark, duck, sf001):
    found = monitoring.errors_by_group(spark, sf001)
    assert_same(spark_rows(found), duck_rows(duck, monitoring.ERRORS_BY_GROUP_SQL, found.columns))
    totals = {r.model_name: (r.fp, r.tp) for r in evaluation.thresholds_at_fpr(spark, sf001).collect()}
    sums = found.groupBy("model_name", "grouping").sum("fp", "tp").collect()
    assert len(sums) == 2 * len(totals) and all((r["sum(fp)"], r["sum(tp)"]) == totals[r.model_name] for r in sums)


def test_delivered_applications_resemble_the_old_ones(spark, sf001):
    rows = monitoring.delivery_drift(spark, sf001).collect()
    assert len(rows) == 31 and all(0 <= r.distance <= 1 for r in rows)


def test_velocities_count_old_and_new_applications(spark, sf001):
    columns = ["application_id", "submitted_at", "branch_id"]
    new = jobs.ingest_landing(spark, sf001).orderBy("file_name", "line_no").select(columns).collect()
    rows = {r[0]: r for r in new if r[0] is not None and r[1]} | {r[0]: r for r in applications(spark, sf001).select(columns).collect()}
    times, of_branch = sorted(r[1] for r in rows.values()), defaultdict(list)
    for r in sorted(rows.values(), key=lambda r: r[1]):
        of_branch[r[2]].append(r[1])

    def within(seen, t, hours):
        return bisect_right(seen, t) - bisect_right(seen, t - timedelta(hours=hours))

    found = monitoring.velocities(spark, sf001).collect()
    assert len(found) == len(rows)
    for r in found:
        _, t, branch = rows[r.application_id]
        assert (r.velocity_6h, r.velocity_24h, r.velocity_4w) == tuple(within(times, t, h) / h for h in (6, 24, 672))
        assert r.bank_branch_count_8w == (None if branch is None else within(of_branch[branch], t, 56 * 24))
