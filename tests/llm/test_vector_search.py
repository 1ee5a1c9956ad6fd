"""Recall of the vector search against all inner products."""

import numpy as np
import pytest

from sensorlake.llm.vector_search import search_nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, queries, k):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, x in usable:
        if q in queries:
            scores = sorted((-float((y * x).sum()), i) for i, y in usable if i != q)[:k]
            out[q] = [(i, pytest.approx(-s)) for s, i in scores]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[1000:1800] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got, want = found(search_nearest(frame, frame.filter("vec_id % 40 = 0"), 10)), expected(rows, set(range(0, 3000, 40)), 10)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    # Among equal vectors the smallest ids come first.
    assert [i for i, _ in got[1200]] == list(range(1000, 1010))


def test_odd_rows_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [None, 1.0]), (7, [inf, 1.0]), (8, [-1.0, 0.0]), (None, [1.0, 1.0]), (9, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows] + [(10, [1.0, 2.0, 3.0], "x")], SCHEMA)
    assert found(search_nearest(frame, frame, 5)) == expected(rows, {1, 2, 8}, 5)
    assert search_nearest(frame.limit(0), frame, 5).count() == search_nearest(frame, frame.limit(0), 5).count() == 0
