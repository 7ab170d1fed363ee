"""Near copies of documents: banded MinHash signatures, verified step by step.

Texts are sets of word shingles, and each distinct set is one node with a
signature of ``VALUES`` MinHash values. Nodes that agree in a whole band of
``ROWS`` values are candidates. Their signatures are compared ``STEP`` values
at a time: a pair is dropped as soon as the values seen leave its similarity a
posterior chance of reaching the threshold below the accepted one. What
survives is verified on the full sets.

A band's bucket may hold a large share of all nodes. Each node is first
compared with the smallest node of its buckets only, which joins most groups of
copies. Buckets that still hold several groups are then compared block by
block, across groups only, and so are the sets of the nodes that look alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import linked, longs, mixed, overlaps, whole_groups
from cohortlens.llm.components import components
from cohortlens.llm.tables import stored, text_key

VALUES, STEP, ROWS = 256, 32, 5
#: One pair in 20,000 at a similarity of 0.8 agrees in no band.
BANDS = 25
#: Nodes of a block; a task compares two blocks at a time.
BLOCK = 500
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FACTORS = np.random.default_rng(23).integers(1, 1 << 32, (VALUES, 1), np.uint32) | np.uint32(1)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; of all words where there are fewer."""
    words = text.translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = hashes[:len(hashes) - width + 1]
    for i in range(1, width):
        out = mixed(out, hashes[i:len(hashes) - width + 1 + i])
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the least of all shingles in each of ``VALUES`` random orders."""
    least, short = np.full(VALUES, 0xFFFFFFFF, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (_FACTORS * short[i:i + 1024]).min(axis=1), out=least)
    return (mixed(least.astype(np.uint64), np.uint64(5)) >> np.uint64(40)).astype(np.uint16)


def least_agreement(threshold: float, miss: float) -> list[tuple[int, int]]:
    """After how many values a pair must agree in how many to stay a candidate.

    With all similarities equally likely beforehand, the posterior chance of
    at least ``threshold`` after ``m`` of ``n`` equal values is that of ``m`` or
    fewer hits in ``n + 1`` draws at ``threshold``. The accepted chance of a
    miss is shared out over the steps.
    """
    cuts = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < miss * STEP / VALUES:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        cuts.append((n, m))
    return cuts


def likely(left: np.ndarray, right: np.ndarray, cuts: list[tuple[int, int]]) -> np.ndarray:
    """Places where the signatures of ``left`` and ``right`` stay candidates to the end."""
    alive, agree = np.arange(len(right)), np.zeros(len(right), np.int64)
    for n, least in cuts:
        part = slice(n - STEP, n)
        agree = agree + (left[alive, part] == right[alive, part]).sum(axis=1)
        stays = agree >= least
        alive, agree = alive[stays], agree[stays]
    return alive


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def _with_both(pairs: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    """``a``, ``b`` and the ``value`` of each as ``left`` and ``right``.

    One ``a`` may be in very many pairs, which are then spread over several copies of it.
    """
    many = stored(pairs.groupBy("a").agg(F.ceil(F.count("b") / BLOCK).cast("int").alias("parts")).filter("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    spread = pairs.join(many, "a", "left").withColumn("part", F.pmod(F.xxhash64("b"), parts).cast("int"))
    firsts = pairs.select("a").distinct().join(many, "a", "left").select(
        "a", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    left = firsts.join(nodes.select(F.col("node").alias("a"), F.col(value).alias("left")), "a")
    return (spread.join(nodes.select(F.col("node").alias("b"), F.col(value).alias("right")), "b")
            .join(left, ["a", "part"]).select("a", "b", "left", "right"))


def _blockwise(groups: DataFrame, name: str) -> DataFrame:
    """Deal each group's nodes into blocks, and copy a node once for each other block."""
    sizes = groups.groupBy(name).agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    return (groups.join(sizes, name)
            .withColumn("side", F.pmod(F.xxhash64("node", name), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"left": F.least("side", "other"), "right": F.greatest("side", "other")})
            .drop("blocks", "other"))


def _met(dealt: DataFrame, name: str) -> DataFrame:
    keys = [name, "left", "right"]
    others = [c for c in dealt.columns if c not in keys]
    return dealt.select(*keys, *others).repartition(*keys).sortWithinPartitions(*keys)


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two blocks that meet in ``group``; the same rows twice where a block meets itself."""
    side = longs(group.column("side"))
    return tuple(np.flatnonzero(side == group.column(c)[0].as_py()) for c in ("left", "right"))


def _groups(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``component`` by ``links``; the node itself where it has none."""
    return nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))


def _links(nodes: DataFrame, sets_of, percent: int, miss: float) -> DataFrame:
    """Enough of the true links between ``nodes`` to connect all that any link connects.

    ``sets_of`` gives the shingle sets of a table of nodes.
    """
    cuts = least_agreement(percent / 100, miss)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _signatures(batch.column("signature"))[:, :BANDS * ROWS].astype(np.uint64)
                paths = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, BANDS))
                for i in range(ROWS):
                    paths = mixed(paths, values[:, i::ROWS])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths.ravel().view(np.int64)),
                     batch.column("node").take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))],
                    ["bucket", "node"])

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = likely(_signatures(batch.column("left")), _signatures(batch.column("right")), cuts)
                yield batch.select(["a", "b"]).take(pa.array(found))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 3):
            left, right = _sides(group)
            signatures, component = _signatures(group.column("signature")), longs(group.column("component"))
            links = np.zeros((group.num_rows, group.num_rows), bool)
            for i in left:
                others = right[component[right] != component[i]]
                alike = others[likely(np.broadcast_to(signatures[i], (len(others), VALUES)),
                                      signatures[others], cuts)]
                links[i, alike] = links[alike, i] = True
            some = links.any(axis=1)
            ids = longs(group.column("node"))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[linked(links)][some])], ["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 3):
            sets = [np.asarray(s.values) for s in group.column("shingles").combine_chunks()]
            if len(sets) < 2:
                continue
            size, shared = np.array([len(s) for s in sets]), overlaps(sets).astype(np.int64)
            links = 100 * shared >= percent * (size[:, None] + size - shared)
            ids = longs(group.column("node"))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[linked(links)])], ["a", "b"])

    placed = stored(nodes.mapInArrow(bands, "bucket long, node long"))
    buckets = placed.groupBy("bucket").agg(F.min("node").alias("first"), F.count("node").alias("n")).filter("n > 1")
    met = stored(placed.join(buckets.drop("n"), "bucket"))
    sets = stored(sets_of(met.select("node").distinct()))

    pairs = met.filter("first != node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    alike = stored(_with_both(stored(pairs), nodes, "signature").mapInArrow(test, "a long, b long"))
    nearest = stored(alike.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    shared = F.size(F.array_intersect("left", "right"))
    true = stored(_with_both(nearest, sets, "shingles").select("a", "b", F.size("left").alias("n_a"),
                                                              F.size("right").alias("n_b"), shared.alias("shared"))
                  .filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
                  .select("a", "b"))

    grouped = stored(_groups(true, met.select("node").distinct()))
    apart = met.select("bucket", "node").join(grouped, "node")
    several = apart.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .filter("least != most").select("bucket")
    dealt = _blockwise(stored(apart.join(several, "bucket")), "bucket").join(nodes.select("node", "signature"), "node")
    candidates = stored(_met(dealt, "bucket").mapInArrow(compare, "a long, b long").distinct())
    together = stored(components(candidates))
    rest = _blockwise(together, "component").join(sets, "node")
    return true.unionByName(_met(rest, "component").mapInArrow(verify, "a long, b long").filter("a != b"))


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 2, miss: float = 0.001,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Texts are linked when the shingles they share are at least ``percent`` of
    those that either has. ``component_id`` is the smallest key that links lead
    to, and ``kept`` marks the rows with that key. ``miss`` is the chance to lose
    a link exactly at the threshold while signatures are compared. ``key`` is a
    whole number. Texts without words have no shingles and no links; rows without a key
    have no links either, no component, and are kept.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures = [], [], []
            for value in batch.column("text"):
                shingles = shingle_set(value.as_py() or b"", width)
                sizes.append(len(shingles))
                both = xxhash.xxh3_128_intdigest(shingles.tobytes())
                sets.append({"a": (both >> 64) - (1 << 63), "b": (both & (1 << 64) - 1) - (1 << 63)})
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "text_key"]).columns, pa.array(sizes, pa.int64()),
                 pa.array(sets, pa.struct([("a", pa.int64()), ("b", pa.int64())])),
                 pa.array(signatures, pa.binary())], ["id", "text_key", "n_shingles", "set", "signature"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    keyed = documents.select(F.col(key).cast("long").alias("id"), text_key(text).alias("text_key"),
                             F.col(text).cast("binary").alias("text"))
    pair = "struct<a: long, b: long>"
    rows = stored(keyed.mapInArrow(
        read, f"id long, text_key {pair}, n_shingles long, set {pair}, signature binary"))
    nodes = stored(rows.filter("id is not null and n_shingles > 0").groupBy("set").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()))

    def sets_of(wanted: DataFrame) -> DataFrame:
        firsts = nodes.join(wanted, "node").select("node", "first.*")
        texts = keyed.join(firsts, ["id", "text_key"]).dropDuplicates(["node"])
        return texts.select("node", "text").mapInArrow(cut, "node long, shingles array<long>")

    found = _groups(_links(nodes, sets_of, percent, miss), nodes.select("node", "set", "first.id"))
    least = found.groupBy("component").agg(F.min("id").alias("component_id"))
    classed = found.join(least, "component").select("set", "component_id")
    named: Column = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (rows.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set")).alias("set"))
            .join(classed, "set", "left")
            .select(F.col("id").alias(key), "n_shingles", named.alias("component_id"),
                    F.coalesce(F.col("id") == named, F.lit(True)).alias("kept")))
