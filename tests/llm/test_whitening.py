"""Whitened vectors against sums of whole numbers taken one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlens.llm.jobs import whitened_embeddings
from cohortlens.llm.whitening import cross_products, fit_whitening, whiten, whole_vectors


@pytest.mark.parametrize("spread", [1, 2, 1000, 1 << 45])
def test_cross_products_are_exact(spread):
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread, (131, 5)) + 1_000_000
    exact = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j], strict=True)) for j in range(5)]
             for i in range(5)]
    assert cross_products(x).tolist() == exact


def made_up(n=400, dims=20):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(n, dims)) * rng.uniform(0.1, 3, dims)).astype("float32").tolist()
    rows += [rows[0]] * 300  # repeats weigh nothing
    odd = [None, [], [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1), [None] * dims, [1.0, 2.0],
           [1e30] * dims]
    return rows, odd


def test_each_row_matches_the_direct_result(spark, tmp_path):
    rows, odd = made_up()
    frame = spark.createDataFrame(list(enumerate([*rows, *odd])), "vec_id long, embedding array<float>")
    frame.selectExpr("*", "1 as n", "2 as id", "3 as x").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert list(out.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained",
                                 "identity_error"]
    x = [[math.floor(64 * c) + 1_000_000 for c in row] for row in rows]
    distinct = sorted(set(map(tuple, x)))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    assert set(out.n) == {n} and len(out) == 16 * len(rows)
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for i, row in enumerate(x)}
    assert dict(zip(out.vec_id, out.deviation, strict=True)) == deviation
    covariance = np.cov(np.array(distinct).T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    explained = out.groupby("component").explained.first()
    assert np.allclose(explained, values[:16] / values.sum(), rtol=1e-9)
    wide = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    first = {row: i for i, row in reversed(list(enumerate(map(tuple, x))))}
    fitted = wide[sorted(first.values())]
    assert np.allclose(fitted.T @ fitted / n, np.eye(16), atol=1e-9) and np.allclose(fitted.mean(0), 0, atol=1e-9)
    assert out.identity_error.max() < 1e-9


def test_few_vectors(spark):
    one = whole_vectors(spark.createDataFrame([("a", [1.0, 2.0])] * 3, "vec_id string, embedding array<double>"))
    model = fit_whitening(one)
    assert model.n == 1 and not model.explained
    assert [(r.id, r.deviation, r.whitened) for r in whiten(one, model).collect()] == [("a", 0, [])] * 3
    two = whole_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>"))
    assert sorted(abs(r.whitened[0]) for r in whiten(two, fit_whitening(two)).collect()) == [1, 1]
    none = one.filter("false")
    assert whiten(none, fit_whitening(none)).count() == 0
