"""Approximate nearest neighbours by inner product from a forest of random-projection trees.

Each tree halves space again and again with planes between two random vectors.
A query walks all trees at once through one priority queue that holds the
branches nearest to it first, and takes the leaves it meets; the vectors of
those leaves are then ranked by their exact inner product.

Trees are grown on a bounded sample, and every vector is then sent down them
on the executors. The vectors of a leaf are dealt over as many groups as its
count asks for, and each group returns only its best few per query. Of equal
vectors only the first ``k + 1`` ids can ever be among the results, so no
more of them travel.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

#: Vectors that one group compares with its queries at most, on average.
GROUP_ROWS = 20_000


@dataclass
class Forest:
    """Nodes of all trees: a plane and two children each; a child below zero is leaf ``-1 - child``."""

    planes: np.ndarray    # nodes x dimensions
    middles: np.ndarray   # nodes
    children: np.ndarray  # nodes x 2
    roots: list[int]
    norm: float           # of the longest vector

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more dimension gives all vectors the same length, so that near means large product."""
        rest = np.sqrt(np.maximum(self.norm ** 2 - np.sum(vectors ** 2, axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        lifted, found = self.lifted(vectors), []
        for root in self.roots:
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                nodes = at[inner]
                side = np.einsum("ij,ij->i", lifted[inner], self.planes[nodes]) > self.middles[nodes]
                at[inner] = self.children[nodes, side.astype(int)]
            found.append(-1 - at)
        return np.stack(found, 1)

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves that a shared queue of branches comes to."""
        query = query * (self.norm / np.linalg.norm(query))
        margins = self.planes[:, :-1] @ query - self.middles
        queue, found = [(-math.inf, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(found) < visits:
            near, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                continue
            margin = float(margins[node])
            heapq.heappush(queue, (max(near, margin), int(self.children[node, 0])))
            heapq.heappush(queue, (max(near, -margin), int(self.children[node, 1])))
        return found


def grow(sample: np.ndarray, norm: float, trees: int, leaf_rows: int, seed: int = 3) -> Forest:
    """Grow trees on ``sample`` until a leaf holds ``leaf_rows`` of it at most."""
    rng = np.random.default_rng(seed)
    planes, middles, children, leaves = [], [], [], 0
    forest = Forest(np.empty((0, 0)), np.empty(0), np.empty((0, 2)), [], norm)
    points = forest.lifted(sample)

    for _ in range(trees):
        top = len(planes)
        waiting = [(np.arange(len(points)), None, 0)]
        root = None
        while waiting:
            rows, parent, branch = waiting.pop()
            node = None
            if len(rows) > leaf_rows:
                for _ in range(5):
                    a, b = points[rng.choice(rows, 2, replace=False)]
                    plane = (a - b) / (np.linalg.norm(a - b) or 1)
                    middle = plane @ (a + b) / 2
                    right = points[rows] @ plane > middle
                    if 0.1 < right.mean() < 0.9:
                        break
                if right.any() and not right.all():
                    node = len(planes)
                    planes.append(plane)
                    middles.append(middle)
                    children.append([0, 0])
                    waiting += [(rows[~right], node, 0), (rows[right], node, 1)]
            if node is None:
                leaves += 1
                node = -leaves
            if parent is None:
                root = node
            else:
                children[parent][branch] = node
        forest.roots.append(root if root is not None else top)
    forest.planes = np.array(planes).reshape(len(planes), points.shape[1])
    forest.middles = np.array(middles)
    forest.children = np.array(children, int).reshape(-1, 2)
    return forest


def visits_for(forest: Forest, sample: np.ndarray, k: int, recall: float,
               queries: int = 300) -> int:
    """How many leaves a search must visit to find ``recall`` of the true neighbours.

    Measured by brute force within the sample. In the whole table neighbours
    are nearer, hence likelier to share a leaf with the query.
    """
    leaves, reached = forest.leaves(sample), []
    total = int(leaves.max()) + 1
    for own in range(min(queries, len(sample))):
        products = sample @ sample[own]
        products[own] = -np.inf
        true = np.argsort(-products)[:k]
        turn = np.full(total, total)
        order = forest.search(sample[own], total)
        turn[order] = np.arange(len(order))
        reached.append(turn[leaves[true]].min(axis=1))
    return int(np.quantile(np.concatenate(reached), recall)) + 1


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
         k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ``k`` largest inner products, negated, and their ids; ties to the smaller id."""
    for first in range(0, len(queries), 512):
        products = queries[first:first + 512] @ vectors.T
        cut = np.full(len(products), -np.inf)
        if products.shape[1] > k + 1:
            cut = np.partition(products, -k - 1, axis=1)[:, -k - 1]
            cut -= 1e-9 * (1 + np.abs(cut))
        for query, own, row, least in zip(queries[first:], query_ids[first:], products, cut, strict=False):
            near = np.flatnonzero((row >= least) & (ids != own))
            # summed in one order for every vector, so that equal vectors tie wherever they stand
            negated = -(vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], negated))[:k]
            yield negated[order], ids[near][order]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v``: vectors that are finite, not zero, and of the commonest length."""
    good = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).filter(
        F.col("id").isNotNull() & F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    common = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("v") == (common.n if common else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
            trees: int = 4, leaf_rows: int = 1000, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, both with ``id`` and ``v``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    inner product. A row is no neighbour of the query with its own id. Trees
    are fitted on ``sample_rows`` vectors at most, and searches visit as many
    leaves as ``recall`` takes there; all vectors are indexed.
    Rows must come from ``usable_vectors``. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    longest = vectors.select(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)
                             .alias("n")).agg(F.max("n"), F.count("n")).first()
    if not longest[1]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = vectors.orderBy(F.xxhash64("id")).limit(sample_rows).select("v").toArrow()
    sample = _matrix(drawn.column("v"))
    forest = grow(sample, math.sqrt(longest[0]), trees,
                  max(2, round(leaf_rows * min(1, len(sample) / longest[1]))))
    visits = visits_for(forest, sample, k, recall)
    shared = spark.sparkContext.broadcast(forest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = shared.value.leaves(_matrix(pa.chunked_array([batch.column("v")])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel()), *(batch.column(c).take(pa.array(np.repeat(
                        np.arange(batch.num_rows), found.shape[1]))) for c in ("id", "v"))],
                    ["leaf", "id", "v"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [shared.value.search(q, visits)
                         for q in _matrix(pa.chunked_array([batch.column("v")]))]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), batch.column("id").take(rows),
                     batch.column("v").take(rows)], ["leaf", "id", "v"])

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and there.num_rows:
            found = list(best(_matrix(asked.column("v")), asked.column("id").to_numpy(),
                              _matrix(there.column("v")), there.column("id").to_numpy(), k))
        ends = np.cumsum([0, *(len(n) for n, _ in found)]).astype(np.int32)
        negated, ids = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([], [])
        near = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(negated, pa.float64()), pa.array(ids, pa.int64())], ["negated", "vec_id"]))
        return pa.table([asked.column("id").cast(pa.int64()).slice(0, len(found)), near],
                        ["query_id", "near"])

    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = vectors.withColumn("copy", first).filter(F.col("copy") <= k + 1).select("id", "v")
    shape = f"leaf long, id long, v {vectors.schema['v'].dataType.simpleString()}"
    indexed = stored(distinct.mapInArrow(index, shape))
    # no more rows than the forest has leaves
    groups = stored(indexed.groupBy("leaf").agg(
        F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("groups")))
    parts = groups.select(F.col("leaf").alias("of_leaf"), F.col("groups").alias("parts"))
    there = indexed.join(groups, "leaf").select(
        "leaf", F.pmod(F.xxhash64("id"), "groups").cast("int").alias("part"), "id", "v")
    visited = queries.select("id", "v").mapInArrow(visit, shape)
    asked = visited.join(parts, visited.leaf == parts.of_leaf).select(
        "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "v")
    found = (asked.groupBy("leaf", "part").cogroup(there.groupBy("leaf", "part"))
             .applyInArrow(compare, "query_id long, near array<struct<negated double, vec_id long>>"))
    # a vector is found once per tree at most
    merged = F.array_distinct(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k * trees))
    return (found.groupBy("query_id").agg(F.slice(merged, 1, k).alias("near"))
            .select("query_id", F.posexplode("near").alias("place", "one"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id",
                    (-F.col("one.negated") + 0.0).alias("score")))
