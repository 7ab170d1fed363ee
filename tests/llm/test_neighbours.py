"""Neighbours against brute force."""

from __future__ import annotations

import math
import random

from cohortlens.llm.neighbours import nearest, usable_vectors


def test_recall_order_and_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 3) for _ in range(12)]) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(60)]  # a frequent vector
    odd = [(3001, None), (3002, [0.0] * 12), (3003, [math.nan] * 12), (3004, [None] * 12),
           (3005, [1.0]), (None, rows[0][1]), (3006, [math.inf] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = usable_vectors(frame)
    plain = {r.id: list(r.v) for r in vectors.collect()}
    assert set(plain) == {i for i, _ in rows}
    found = {}
    for r in nearest(vectors, vectors.filter("id % 20 = 0"), k=10, leaf_rows=100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in plain if i % 20 == 0}
    hits = 0
    for q, got in found.items():
        true = sorted((round(-math.fsum(a * b for a, b in zip(plain[q], v, strict=True)), 9), i)
                      for i, v in plain.items() if i != q)
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        assert all((round(-s, 9), i) in true for _, i, s in got)
        hits += len({i for _, i in true[:10]} & {i for _, i, _ in got})
    assert hits >= 0.9 * 10 * len(found)
    few = usable_vectors(frame.filter("vec_id in (0, 20, 3001)"))
    assert [(r.query_id, r.vec_id) for r in nearest(few, few).orderBy("query_id").collect()] == \
        [(0, 20), (20, 0)]
    assert nearest(few.filter("false"), few).count() == 0
