"""Ranked documents against scores of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cohortlens.llm import ranked_search
from cohortlens.llm.jobs import benchmark_matches
from cohortlens.llm.ranked_search import Block, best_documents, blocks

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def direct(docs, items, k):
    counted = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scores = []
        for key, c in counted:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, key))
        for rank, (score, key) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, key, -score


def made_up(rng, n):
    words = [f"w{i}" for i in range(300)]
    odds = [1 / (i + 1) for i in range(300)]
    return [(i, " ".join(rng.choices(words, odds, k=rng.choice([1, 5, 40, 200])))) for i in range(n)]


def test_matches_scores_of_all_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    docs = made_up(rng, 700)
    docs += [(i + 700, docs[i % 5][1]) for i in range(60)]  # equal scores
    docs += [(900, None), (901, ""), (902, " ,;"), (903, "W1 Élan, w2-w3 w299 " * 9000), (904, "élan Élan ÉLAN")]
    items = made_up(rng, 30) + [(50, None), (51, "Élan!"), (52, "absent"), (53, docs[3][1].upper())]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as id", "3 as terms") \
        .repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*items, items[0]], "item_id long, text string").selectExpr("*", "1 as item") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    out = benchmark_matches(spark, str(tmp_path))
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, out.collect())) == sorted(direct(docs, items, 20))
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 4000)  # several blocks of items
    assert sorted(map(tuple, benchmark_matches(spark, str(tmp_path)).collect())) == sorted(direct(docs, items, 20))


def test_blocks_of_documents_and_other_keys(spark, monkeypatch):
    docs = [(f"d{i:04}", t) for i, t in made_up(random.Random(8), 400)]
    items = [("a", "w0 w3 w50"), ("b", "w200 w1")]
    frame = spark.createDataFrame(docs, "doc_id string, text string").coalesce(1)
    asked = spark.createDataFrame(items, "item_id string, text string")
    out = best_documents(frame, asked, k=7)
    assert sorted(map(tuple, out.collect())) == sorted(direct(docs, items, 7))
    assert best_documents(frame.filter("false"), asked).count() == 0
    assert best_documents(frame, asked.filter("false")).count() == 0


def test_blocks_hold_every_row_once():
    rng = random.Random(1)
    rows = [(i, [7] * rng.choice([0, 1, 3, 30])) for i in range(200)]
    batches = [pa.RecordBatch.from_pylist([{"id": i, "terms": t} for i, t in rows[a:a + 50]],
                                          pa.schema({"id": pa.int64(), "terms": pa.list_(pa.int32())}))
               for a in range(0, 200, 50)]
    found = [t.to_pylist() for t in blocks(iter(batches), 20)]
    assert [(r["id"], r["terms"]) for t in found for r in t] == rows
    assert all(len(t) == 1 or sum(len(r["terms"]) for r in t) <= 20 for t in found)


def test_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(2)
    n = 20_000
    term = np.tile([0, 1], n)
    impact = rng.integers(1, 1000, 2 * n)
    impact[:200] = 100_000
    block = Block(np.arange(0, 2 * n + 1, 2), term, impact, 2)
    read = []
    listed = block.listed_document

    class Counted:
        def __getitem__(self, at):
            read.append(len(at))
            return listed[at]

    block.listed_document = Counted()
    documents, _ = block.search(np.array([0, 1]), np.array([3, 2]), 20, np.empty(0, np.int64))
    assert documents.tolist() == list(range(20)) and sum(read) < n / 10
