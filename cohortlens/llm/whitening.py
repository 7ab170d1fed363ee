"""Whitening of embeddings from exact cross-products counted on bit planes.

Entries become whole numbers (``floor(64 * c) + 1000000``). A task shifts each
dimension to start at zero, packs its bit planes over the rows into words, and
counts the ones that two planes share; weighted by the planes' places these
counts are exact cross-products. They are centred as whole numbers too, so
that the covariance is rounded only once, before its eigenvectors are taken.

What leaves a task is one number per pair of dimensions, however many rows it
read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, OFFSET = 64, 1_000_000
#: Entries of this size or more would leave the range in which sums are exact.
LIMIT = float(1 << 40)


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: their number, sums and scaled components."""

    n: int
    sums: np.ndarray         # per dimension, Python integers
    components: np.ndarray   # dimensions x components, each over the root of its eigenvalue
    explained: list[float]   # share of the total variance
    identity_error: float    # largest entry of the whitened covariance minus the identity


def whole_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the entries as whole numbers, of every usable vector.

    Left out are vectors that are NULL or empty, hold a NULL, non-finite or
    huge (2^40) entry, or are not of the commonest length.
    """
    good = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).filter(
        F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LIMIT)) & (F.size("v") > 0))
    common = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("v") == (common.n if common else 0)).select(
        "id", F.transform("v", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sums over the rows of ``x`` of each two columns' product, as Python integers."""
    low = x.min(axis=0)
    shifted = x - low
    bits = max(int(shifted.max()).bit_length(), 1)
    padded = np.pad(shifted, ((0, -len(x) % 64), (0, 0)))
    planes = np.stack([np.packbits((padded >> b & 1).astype(np.uint8), axis=0).T for b in range(bits)], 1)
    planes = np.ascontiguousarray(planes.reshape(x.shape[1] * bits, -1)).view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    shared = shared.reshape(x.shape[1], bits, x.shape[1], bits)
    by_left = np.tensordot(1 << np.arange(bits), shared, (0, 1))
    products = sum(by_left[:, :, b].astype(object) << b for b in range(bits))
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on the distinct ``x`` of ``vectors``, however often each is repeated.

    Components without variance (beyond the rank of the vectors) are left out,
    so a table with fewer than two distinct vectors has none.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                # a column of ones adds the sums and the number of rows
                x = np.pad(_matrix(batch.column("x")), ((0, 0), (0, 1)), constant_values=1)
                total = cross_products(x) + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["i", "j", "product"])

    found = (vectors.select("x").distinct().mapInArrow(scatter, "i int, j int, product decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("product").alias("product")).collect())
    if not found:
        return Whitening(0, np.empty(0, object), np.empty((0, 0)), [], 0.0)
    last = max(r.i for r in found)
    total = np.zeros((last + 1, last + 1), object)
    for r in found:
        total[r.i, r.j] = total[r.j, r.i] = int(r.product)
    n, sums = total[last, last], total[:last, last]
    covariance = ((n * total[:last, :last] - np.outer(sums, sums)) / n ** 2).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    real = values > max(values[0], 0) * last * np.finfo(float).eps
    scaled = directions[:, real] / np.sqrt(values[real])
    off = scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])
    return Whitening(n, sums, scaled, (values[real] / np.trace(covariance)).tolist(),
                     float(np.abs(off).max(initial=0)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` for every row of ``vectors``.

    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared. ``whitened`` holds one number per component.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = model.n * _matrix(batch.column("x")).astype(object) - model.sums
                whitened = (centred / model.n).astype(float) @ model.components
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array((centred ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                     pa.array(list(whitened), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")
