"""Similarity join of documents on word shingles by the chosen-path method.

Texts are compared as sets of five-word shingles. A run splits all sets by a
shingle sampled from each with shared randomness (a MinHash), so that a pair
with Jaccard similarity ``s`` stays together with probability ``s``; buckets
that are still large are split again, and small ones are compared by brute
force. Each split is made twice, by two shingles, so that a similar pair
survives any number of splits. Runs repeat with other samples until pairs at
the threshold are found with the wanted recall. A bucket whose texts are so
much alike that splits hardly part them is compared whole, each block of it
with each other.

What brute force finds on the sketches are candidates. Each group they connect
is then compared exactly on whole shingle sets, again in blocks, which counts
the links of every text. Equal texts are compared once, and no task lists the
pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import linked, longs, mixed, overlaps, whole_groups
from cohortlens.llm.components import components
from cohortlens.llm.tables import stored, text_key

SHINGLE, COORDINATES = 5, 128
#: Buckets up to this size are compared at once, and up to a block's size after ``EARLY`` splits.
SMALL, EARLY, BLOCK = 64, 3, 500
#: Splits after which every large bucket is compared whole, as later ones mostly repeat coordinates.
LAST = 6
#: Texts that show how alike a bucket is. From this share of equal coordinates on, splitting by
#: two of them leaves as many pairs to compare as there were.
SAMPLE, ALIKE = 100, 0.5
#: Letters and digits of ASCII in lower case, all else of ASCII a space.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) \
    + bytes(range(128, 256))
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, np.uint64) | np.uint64(1)


def shingles(words: list[bytes]) -> np.ndarray:
    """Distinct hashes of five-word runs; of all words where there are fewer."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    out = hashes[:len(hashes) - width + 1]
    for i in range(1, width):
        out = mixed(out, hashes[i:len(hashes) - width + 1 + i])
    return np.unique(out)


def sketch(found: np.ndarray) -> np.ndarray:
    """One sampled shingle per coordinate, as 32 bits."""
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(found), 2048):
        drawn = (found[i:i + 2048, None] * _FACTORS) >> np.uint64(32)
        np.minimum(least, drawn.min(axis=0).astype(np.uint32), out=least)
    return least


def _node(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at ``threshold`` met in a bucket, however deep the splits go.

    All runs draw from one sketch, so the chance is taken over the number of
    coordinates that the pair may agree in.
    """
    agree = np.arange(COORDINATES + 1)
    chance = np.array([math.comb(COORDINATES, k) * threshold ** k * (1 - threshold) ** (COORDINATES - k)
                       for k in agree.tolist()])
    stays = np.ones(len(agree))
    for _ in range(LAST):
        stays = 1 - (1 - agree / COORDINATES * stays) ** 2
    runs = 1
    while chance @ (1 - stays) ** runs > 1 - recall:
        runs += 1
    return runs


def _split(paths: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and new paths: each bucket's path chooses two coordinates to split by."""
    draw = mixed(paths, np.uint64(1))
    first = (draw % np.uint64(COORDINATES)).astype(int)
    second = (first + 1 + ((draw >> np.uint64(20)) % np.uint64(COORDINATES - 1)).astype(int)) % COORDINATES
    rows = np.tile(np.arange(len(paths)), 2)
    at = np.append(first, second)
    tokens = sketches[rows, at].astype(np.uint64) | (at.astype(np.uint64) << np.uint64(32))
    return rows, mixed(mixed(paths[rows], np.uint64(2)), tokens)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _candidates(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links between ``nodes`` (``node``, ``sketch``) whose sketches come near the threshold."""
    roots = mixed(np.arange(runs_for(recall, threshold), dtype=np.uint64), np.uint64(3))
    # four standard errors of a sketch's estimate below the threshold
    near = threshold - 4 * math.sqrt(threshold * (1 - threshold) / COORDINATES)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = _sketches(batch.column("sketch"))
            starts = [longs(batch.column("path")).view(np.uint64)] if "path" in batch.schema.names \
                else [np.full(batch.num_rows, r) for r in roots]
            for paths in starts:
                rows, found = _split(paths, sketches)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("node").take(pa.array(rows))],
                    ["path", "node"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 1):
            sketches = _sketches(group.column("sketch").combine_chunks())
            n = len(sketches)
            equal = sum(int((sketches == s).sum()) for s in sketches) / COORDINATES - n
            if equal >= ALIKE * n * (n - 1):
                yield pa.RecordBatch.from_arrays([group.column("path").combine_chunks()[:1]], ["path"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 3):
            if group.num_rows < 2:
                continue
            sketches, side = _sketches(group.column("sketch").combine_chunks()), longs(group.column("side"))
            left, right = (np.flatnonzero(side == group.column(c)[0].as_py()) for c in ("left", "right"))
            if not len(left) or not len(right):
                continue
            links = np.zeros((len(side), len(side)), bool)
            links[np.ix_(left, right)] = [(sketches[right] == s).mean(axis=1) >= near for s in sketches[left]]
            labels, ids = linked(links | links.T), longs(group.column("node"))
            if (hooked := labels != np.arange(len(labels))).any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[hooked]), pa.array(ids[labels[hooked]])], ["a", "b"])

    def dealt(buckets: DataFrame, blocks) -> DataFrame:
        """Each text once for every pair of blocks that its own is in."""
        return (buckets.withColumn("blocks", blocks)
                .withColumn("side", F.pmod(F.xxhash64("node", "path"), "blocks").cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("path", F.least("side", "other").alias("left"),
                        F.greatest("side", "other").alias("right"), "side", "node"))

    paths, leaves, level = nodes.mapInArrow(split, "path long, node long"), [], 0
    while True:
        level += 1
        paths = stored(paths)
        sizes = paths.groupBy("path").agg(F.count("node").alias("size")).filter("size > 1")
        sized = stored(paths.join(sizes, "path"))
        at_once = F.col("size") <= (SMALL if level < EARLY else BLOCK)
        leaves.append(sized.filter(at_once).select(
            "path", *[F.lit(0).alias(c) for c in ("left", "right", "side")], "node"))
        large = sized.filter(~at_once)
        blocks = F.ceil(F.col("size") / BLOCK).cast("int")
        if level == LAST or large.isEmpty():
            leaves.append(dealt(large, blocks))
            break
        sample = large.filter(F.pmod(F.xxhash64("path", "node"), F.ceil(F.col("size") / SAMPLE)) == 0)
        whole = stored(sample.join(nodes, "node").select("path", "sketch")
                       .repartition("path").sortWithinPartitions("path").mapInArrow(alike, "path long"))
        leaves.append(dealt(large.join(whole, "path", "left_semi"), blocks))
        paths = large.join(whole, "path", "left_anti").join(nodes, "node").select(
            "path", "node", "sketch").mapInArrow(split, "path long, node long")
    pairs = reduce(DataFrame.unionByName, leaves)
    return (pairs.join(nodes, "node").select("path", "left", "right", "side", "sketch", "node")
            .repartition("path", "left", "right").sortWithinPartitions("path", "left", "right")
            .mapInArrow(compare, "a long, b long").distinct())


def _exact(texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``node``, one text it is linked to (or itself) and its ``links``, block by block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 3):
            sets, seen, sides = [], {}, []
            for node, side, text in zip(*(group.column(c).to_pylist() for c in ("node", "side", "text")),
                                        strict=True):
                words = text.encode("utf-8").translate(PLAIN).split()
                if node not in seen and _node(words) == node:  # texts may share an id
                    seen[node] = len(sets)
                    sets.append(shingles(words))
                    sides.append(side)
            if len(sets) < 2:
                continue
            both = overlaps(sets)
            size = np.array([len(s) for s in sets], np.float32)
            links = both >= threshold * (size[:, None] + size - both) - 1e-4
            np.fill_diagonal(links, False)
            if group.column("left")[0] != group.column("right")[0]:
                links &= np.array(sides)[:, None] != np.array(sides)
            ids = np.array(list(seen), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[linked(links)]), pa.array(links.sum(axis=1))],
                ["a", "b", "links"])

    sizes = groups.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (texts.join(groups.join(sizes, "component"), "node")
             .withColumn("side", side)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("side", "other").alias("left"),
                     F.greatest("side", "other").alias("right"), "side", "node", "text"))
    return (dealt.repartition("component", "left", "right")
            .sortWithinPartitions("component", "left", "right")
            .mapInArrow(compare, "a long, b long, links long"))


def _classified(documents: DataFrame, threshold: float, recall: float, key: str,
                text: str) -> tuple[DataFrame, DataFrame]:
    """Rows as ``id``, ``text_key`` and ``node``, and what was found for each node.

    Rows may repeat an id with other texts, so a class is named by the ``id``
    and the ``text_key`` of its first row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches = [], []
            for value in batch.column(2):
                words = (value.as_py() or "").encode("utf-8").translate(PLAIN).split()
                nodes.append(_node(words) if words else None)
                sketches.append(sketch(shingles(words)).tobytes() if words else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())],
                ["id", "text_key", "node", "sketch"])

    keyed = documents.select(F.col(key).cast("long").alias("id"), text_key(text).alias("text_key"),
                             F.col(text).alias("text"))
    rows = stored(keyed.mapInArrow(
        read, "id long, text_key struct<a: long, b: long>, node long, sketch binary"))
    nodes = stored(rows.filter("id is not null and node is not null").groupBy("node").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.first("sketch").alias("sketch")))
    groups = stored(components(_candidates(nodes.select("node", "sketch"), threshold, recall)))
    wanted = groups.join(nodes.select("node", "first.*"), "node").select("node", "id", "text_key")
    texts = (keyed.filter("id is not null and text is not null")
             .join(wanted, ["id", "text_key"]).select("node", "text"))
    links = stored(_exact(texts, groups, threshold))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    joined = components(links.select("a", "b"))
    classed = (nodes.select("node", "first").join(joined, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    least = classed.groupBy("component").agg(F.min("first").alias("class"))
    return rows.select("id", "text_key", "node"), stored(
        classed.join(least, "component").join(counts, "node", "left").select("node", "class", "n_links"))


def similar_documents(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` for every row of ``documents``.

    A class holds the documents that links of at least ``threshold`` connect,
    and its id is the smallest key in it. ``n_links`` counts the other texts
    that a document is linked to; copies (texts with equal words) share a
    class and are no links. Texts without words, and rows without a key, are
    in a class of their own without links.
    """
    rows, found = _classified(documents, threshold, recall, key, text)
    return (rows.select("id", F.when(F.col("id").isNotNull(), F.col("node")).alias("node"))
            .join(found, "node", "left")
            .select(F.col("id").alias(key), F.coalesce("class.id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_copies(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``documents`` for each class of near copies, the one with the smallest key.

    Rows that share a key but not a text are judged one by one. Texts without
    words are only dropped where key and text repeat; rows without a key all stay.
    """
    rows, found = _classified(documents, threshold, recall, key, text)
    kept = found.select("class.*").unionByName(
        rows.filter("id is not null and node is null").select("id", "text_key")).distinct()
    return (documents.select(F.struct(*documents.columns).alias("row"),
                             F.col(key).cast("long").alias("id"), text_key(text).alias("text_key"))
            .join(kept, ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("row.*")
            .unionByName(documents.filter(F.col(key).cast("long").isNull())))
