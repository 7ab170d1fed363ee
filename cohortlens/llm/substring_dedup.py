"""Removing passages that an earlier document already holds, by level-wise doubling.

A run of words can only repeat if the runs half as long within it repeat. The
first level therefore looks at short windows alone, and only at one per window
of twice its length: the one with the smallest hash, which equal windows agree
on. Windows around one that stands in several documents are extended to twice
the length and compared again, level by level, up to the wanted length; there,
those whose words also start in a document with a smaller id are removed. All
levels meet by 64-bit hashes of the words in order.

A passage that very many documents share does not gather in one task: rows
that a batch of documents settles by itself travel under a key of their own,
and only one document's rows per batch meet those of other batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import set_aside

#: Words that are compared at once; a longer text is compared alone.
BATCH_WORDS = 800_000
#: Levels start below this many words; runs of a few words repeat too often to tell anything.
FIRST = 12
ROWS = "hash long, doc long, place long, settled boolean"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = left * np.uint64(0x9E3779B97F4A7C15) + right
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, each level joining two runs of the one below."""
    if length == 1:
        return words
    half = (length + 1) // 2
    below = window_hashes(words, half)
    return _mixed(below[:max(len(words) - length + 1, 0)], below[length - half:])


def _anchors(halves: np.ndarray, length: int) -> np.ndarray:
    """For each full window, the start of its half window with the smallest hash."""
    choices = length - length // 2 + 1
    if len(halves) < choices:
        return np.empty(0, np.int64)
    spread = _mixed(halves, halves)  # so that the choice says nothing about the words
    return np.lib.stride_tricks.sliding_window_view(spread, choices).argmin(1) + \
        np.arange(len(halves) - choices + 1)


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mark(text: str) -> Column:
    """Tells apart documents that share an id; rows carry it in the upper bits of a place."""
    return F.xxhash64(text).bitwiseAND(F.lit(0x7FFFFFFF))


def _settle(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray,
            earlier_only: bool) -> pa.RecordBatch:
    """Rows of ``ROWS``: settled where this batch alone shows the window to repeat.

    With ``earlier_only`` a repeat counts only in a document with a smaller id.
    """
    if not len(hashes):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (
            pa.int64(), pa.int64(), pa.int64(), pa.bool_())], ["hash", "doc", "place", "settled"])
    order = np.argsort(hashes, kind="stable")
    hashes, docs, places = hashes[order], docs[order], places[order]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(new, len(hashes)))
    least = np.repeat(np.minimum.reduceat(docs, new), sizes)
    settled = docs > least
    own = docs.astype(np.uint64)
    keys = np.where(settled, _mixed(own, own), hashes)
    if not earlier_only:
        settled |= np.repeat(np.maximum.reduceat(docs, new), sizes) > least
    # back in the order of the texts: neighbouring rows are alike there and compress well
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    keys, docs, places, settled = keys[back], docs[back], places[back], settled[back]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(docs), pa.array(places), pa.array(settled)],
        ["hash", "doc", "place", "settled"])


def _by_batches(columns: Callable[..., tuple[np.ndarray, np.ndarray]],
                earlier_only: bool) -> Callable:
    """A mapInArrow function over ``key``, ``mark``, ``text`` and what ``columns`` takes beside words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, words_waiting = [], 0
        for batch in batches:
            for doc, mark, text, *more in zip(*batch.columns, strict=True):
                words = _word_hashes(text.as_py().encode("utf-8"))
                hashes, starts = columns(words, *(m.as_py() for m in more))
                waiting.append((hashes, np.full(len(hashes), doc.as_py()), starts + (mark.as_py() << 32)))
                words_waiting += len(words)
                if words_waiting >= BATCH_WORDS:
                    yield _settle(*map(np.concatenate, zip(*waiting, strict=True)), earlier_only)
                    waiting, words_waiting = [], 0
        if waiting:
            yield _settle(*map(np.concatenate, zip(*waiting, strict=True)), earlier_only)

    return run


def repeated_starts(documents: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """``key``, ``mark`` and ``places``, where windows start that a smaller key's document also holds.

    ``documents`` has no NULL among keys and texts, and a ``mark`` for each text.
    """
    levels = [length // 2, length]
    while levels[0] >= FIRST:
        levels.insert(0, levels[0] // 2)
    read, together = documents.select(key, text, "mark"), Window.partitionBy("hash")

    def first(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(words, levels[0])
        chosen = np.unique(_anchors(hashes, levels[1]))
        return hashes[chosen], chosen

    def extended(below: int, level: int, above: int | None) -> Callable:
        def run(words: np.ndarray, places: list[int]) -> tuple[np.ndarray, np.ndarray]:
            shorter, hashes = window_hashes(words, below), window_hashes(words, level)
            candidate = np.zeros(len(shorter), bool)
            candidate[places] = True
            stays = candidate[_anchors(shorter, level)]
            if above:
                anchor = np.zeros(len(stays), bool)
                anchor[_anchors(hashes, above)] = True
                stays &= anchor
            chosen = np.flatnonzero(stays)
            return hashes[chosen], chosen

        return run

    def placed(rows: DataFrame) -> DataFrame:
        start = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF))
        return (rows.groupBy(F.col("doc").alias(key), F.shiftright("place", 32).alias("mark"))
                .agg(F.collect_list(start).alias("places")))

    def in_several(rows: DataFrame) -> DataFrame:
        return placed(rows.withColumns({
            "least": F.min("doc").over(together), "most": F.max("doc").over(together),
            "known": F.max("settled").over(together)}).filter("known or least < most"))

    found = in_several(read.select(key, "mark", text).mapInArrow(_by_batches(first, False), ROWS))
    for below, level, above in zip(levels, levels[1:-1], levels[2:], strict=False):
        found = in_several(read.join(found, [key, "mark"]).mapInArrow(
            _by_batches(extended(below, level, above), False), ROWS))
    last = read.join(found, [key, "mark"]).mapInArrow(
        _by_batches(extended(*levels[-2:], None), True), ROWS)
    return placed(last.withColumn("least", F.min("doc").over(together)).filter("settled or doc > least"))


def remove_repeats(documents: DataFrame, length: int = 13, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``documents`` with ``kept``, ``n_words`` and ``n_removed``.

    A word goes if a run of ``length`` words around it also starts in a
    document with a smaller ``key``. ``kept`` is the other words, joined by
    single spaces. Words are what stands between ASCII white space. NULL and
    empty texts have no words; a document without a key keeps all of its own
    and takes none from others. Rows that repeat a key are judged one by one.
    Existing columns of the three names are replaced.
    """
    shape = "struct<kept string, n_words long, n_removed long>"

    @F.arrow_udf(shape)
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for value, starts in zip(texts, places, strict=True):
            data = (value.as_py() or "").encode("utf-8")
            words = data.split()
            edges = np.zeros(len(words) + 1, np.int64)
            if starts.is_valid:
                own = np.unique(np.array(starts.as_py(), np.int64))
                np.add.at(edges, own, 1)
                np.add.at(edges, own + length, -1)
            stays = np.cumsum(edges[:-1]) == 0
            kept = [w for w, s in zip(words, stays.tolist(), strict=True) if s] \
                if not stays.all() else words
            rows.append((b" ".join(kept).decode("utf-8"), len(words), len(words) - len(kept)))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.int64())], ["kept", "n_words", "n_removed"])

    documents, names = set_aside(documents.drop("kept", "n_words", "n_removed"), "places", "cut", "mark")
    columns = documents.columns
    comparable = F.col(key).isNotNull() & F.col(text).isNotNull()
    # the same rows and columns meet both levels' findings, so Spark shuffles the texts once
    whole = documents.select(*columns, _mark(text).alias("mark")).filter(comparable)
    judged = whole.join(repeated_starts(whole, length, key, text), [key, "mark"], "left")
    others = documents.select(*columns).filter(~comparable).withColumn(
        "places", F.lit(None).cast("array<bigint>"))
    return (judged.select(*columns, "places").unionByName(others)
            .select(*columns, cut(text, "places").alias("cut")).select(*columns, "cut.*")
            .withColumnsRenamed(names))
