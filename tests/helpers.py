"""Comparison helpers for tests: order-insensitive, float-tolerant."""

from __future__ import annotations

import math



def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def spark_rows(sdf, columns=None) -> list[tuple]:
    columns = columns or sdf.columns
    recs = [tuple(_norm(r[c]) for c in columns) for r in sdf.collect()]
    return sorted(recs, key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return sorted([tuple(_norm(r[c]) for c in columns) for r in recs], key=repr)


def assert_same(a: list[tuple], b: list[tuple], rel: float = 1e-6):
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def brute_force_knn(qid, qx, cid, cx, k: int, exclude_self: bool = True) -> list[tuple]:
    """Neighbours by a full sort: ``(query_id, rank, neighbour_id, distance)``."""
    import numpy as np

    out = []
    for i, a in enumerate(qx):
        d = np.sqrt(((cx - a) ** 2).sum(1))
        cand = sorted((d[j], cid[j]) for j in range(len(cid)) if not (exclude_self and cid[j] == qid[i]))
        for r, (dist, nid) in enumerate(cand[:k]):
            out.append((int(qid[i]), r + 1, int(nid), float(dist)))
    return out
