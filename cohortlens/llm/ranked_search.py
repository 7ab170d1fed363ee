"""The best documents for each of some texts, by weighted shared terms.

Documents are searched where they lie: a task turns a block of them into one
list per term, ordered by impact, and searches it with the Best Position
Algorithm. It reads the lists in step, looks every document it meets up in all
lists at once, and marks the places where it stands there. The first place of
each list that is still unseen bounds what any unseen document can score; the
search stops when that bound is strictly below the k-th best score, which a
task carries from block to block.

Counts (documents, terms, and documents of each term) are taken over the whole
table before. Search texts are taken in blocks of a bounded size, whose terms
are the only ones that lists are made for.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

#: Lower-case A to Z; letters, digits and all beyond ASCII make terms, the rest separates them.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
ITEM_BYTES = 16 << 20
#: List entries that one block holds, unless a single document has more.
ENTRIES = 1 << 20


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Block:
    """Documents as entries (term and impact), and the same entries as lists by falling impact.

    ``starts`` gives each document's first entry, with one number more for the end.
    """

    def __init__(self, starts: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.starts, self.term, self.impact, self.n_terms = starts, term, impact, n_terms
        order = np.lexsort((-impact, term))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed_impact = impact[order]
        self.listed_document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[order]
        self.lists = np.searchsorted(term[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int,
               before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` documents and their scores, first documents first among equals.

        Documents that score less than the ``k``-th of the scores found ``before`` may be missing.
        """
        weight = np.zeros(self.n_terms, np.int64)
        weight[terms] = weights
        unseen, ends = self.lists[terms], self.lists[terms + 1]  # each list's first unseen place
        seen, known = np.zeros(len(self.term), bool), np.zeros(len(self.starts) - 1, bool)
        documents, scores, top, step = np.empty(0, np.int64), np.empty(0, np.int64), before, 32
        read = unseen.copy()
        while (unseen < ends).any():
            upto = np.minimum(read + step, ends)
            met = self.listed_document[ranges(read, upto)]
            met = np.unique(met[~known[met]])
            if len(met):
                known[met] = True
                first, end = self.starts[met], self.starts[met + 1]
                entries = ranges(first, end)
                seen[self.place[entries]] = True
                found = np.add.reduceat(weight[self.term[entries]] * self.impact[entries],
                                        np.cumsum(end - first) - (end - first))
                documents, scores = np.append(documents, met), np.append(scores, found)
                best = np.lexsort((documents, -scores))[:k]
                documents, scores = documents[best], scores[best]
                top = np.sort(np.append(before, scores))[-k:]
            for i in np.flatnonzero(unseen < ends):
                rest = seen[unseen[i]:ends[i]]
                gap = int(rest.argmin())
                unseen[i] = ends[i] if rest[gap] else unseen[i] + gap
            left = unseen < ends
            if len(top) == k and weights[left] @ self.listed_impact[unseen[left]] < top[0]:
                break
            read, step = np.maximum(upto, unseen), step * 2
        return documents, scores


def _entries(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, number of terms ``n``, and the ``terms`` of the vocabulary with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                found, often = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(often)
            ends = pa.array(np.cumsum([0, *map(len, terms[1:])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))],
                ["id", "n", "terms", "counts"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count, f"id {kind}, n long, terms array<int>, counts array<long>").filter("n > 0")


def blocks(batches: Iterator[pa.RecordBatch], most: int = ENTRIES) -> Iterator[pa.Table]:
    """Rows of all batches in tables of up to ``most`` list entries; one row may have more."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(int(np.searchsorted(ends, before + most - size, "right")), start + (not held))
            if end > start:
                held.append(batch.slice(start, end - start))
                size += int(ends[end - 1]) - before
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            start = end
    if held:
        yield pa.Table.from_batches(held)


def _search_block(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of each task for a bounded number of items."""
    texts: dict[object, Counter[bytes]] = {}
    for item in items.toLocalIterator():
        texts.setdefault(item.item, Counter()).update(terms_of(item.text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    entries = stored(_entries(documents, vocabulary))
    total = entries.agg(F.count("n").alias("documents"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r.term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * r["count"] + 1)))
    wanted = []
    for counted in texts.values():
        terms = np.array([vocabulary[t] for t in counted], np.int64)
        of_item = weights[terms] * np.array(list(counted.values()), np.int64)
        wanted.append((terms[of_item > 0], of_item[of_item > 0]))
    shared = documents.sparkSession.sparkContext.broadcast((list(texts), wanted))
    item_type, id_type = items.schema["item"].dataType, documents.schema["id"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asked = shared.value
        tops = [np.empty(0, np.int64)] * len(names)
        for block in blocks(batches):
            block = block.take(pc.sort_indices(block.column("id"))).combine_chunks()
            counts, terms = (block.column(c).combine_chunks() for c in ("counts", "terms"))
            sizes = pc.list_value_length(terms).to_numpy()
            n = np.repeat(block.column("n").to_numpy(), sizes)
            often = counts.flatten().to_numpy()
            length = 75 + 25 * n * total.documents // total.terms
            index = Block(np.append(0, np.cumsum(sizes)), terms.flatten().to_numpy(),
                          1_000_000_000 * often // (1000 * often + 12 * length), len(vocabulary))
            for i, (of_item, heavy) in enumerate(asked):
                documents, scores = index.search(of_item, heavy, k, tops[i])
                tops[i] = np.sort(np.append(tops[i], scores))[-k:]
                good = scores >= max(1, tops[i][0] if len(tops[i]) == k else 1)
                if good.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names[i]] * int(good.sum())), block.column("id").combine_chunks().take(
                            pa.array(documents[good])), pa.array(scores[good])], ["item", "id", "score"])

    return entries.select("id", "n", "terms", "counts").mapInArrow(
        search, f"item {item_type.simpleString()}, id {id_type.simpleString()}, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id",
                   item_key: str = "item_id", text: str = "text") -> DataFrame:
    """``item_key``, ``rank`` from 1, ``key`` and ``score``: the ``k`` best documents of each item.

    A term weighs more the fewer documents hold it, and counts less the oftener
    it is repeated and the longer the document is. Equal scores rank by
    ``key``, and documents that share nothing of weight with an item are left
    out. Texts under one ``item_key`` make one item, exact repeats counted once.
    NULL and empty texts hold no terms and never appear.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_key).alias("item"), F.col(text).cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // ITEM_BYTES) or 1
    found = reduce(DataFrame.unionByName, [
        _search_block(rows, asked.filter(F.pmod(F.xxhash64("item"), F.lit(n)) == i), k) for i in range(n)])
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score"))
