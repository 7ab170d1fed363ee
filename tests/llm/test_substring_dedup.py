"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from cohortlens.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(rows, length):
    first = defaultdict(lambda: float("inf"))
    for doc, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - length + 1):
            if doc is not None:
                key = tuple(words[i:i + length])
                first[key] = min(first[key], doc)
    for doc, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - length + 1):
            if doc is not None and first[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        kept = [w for i, w in enumerate(words) if i not in gone]
        yield doc, " ".join(kept), len(words), len(gone)


def test_matches_a_direct_search(spark):
    rng = random.Random(2)

    def fresh(n):
        return [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(n)]

    passages = [fresh(n) for n in (12, 13, 14, 40, 200)]
    rows = []
    for i in range(300):
        words = fresh(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)[rng.randint(0, 2):]
        rows.append((i, rng.choice([" ", "\n", "\t  "]).join(words)))
    rows += [(400, None), (401, ""), (None, rows[5][1]), (402, "la " * 500), (403, "la " * 40),
             (404, "x\x1cy\xa0z é " * 20), (405, " x\x1cy\xa0z é" * 20), (7, rows[9][1]),
             (7, rows[7][1]), (406, " ".join(passages[4]) * 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as kept", "1 as places")
    for length in (13, 5, 30):
        out = remove_repeats(frame.repartition(6), length)
        assert out.columns == ["doc_id", "text", "places", "kept", "n_words", "n_removed"]
        got = [(r.doc_id, r.kept, r.n_words, r.n_removed) for r in out.collect()]
        assert sorted(got, key=str) == sorted(direct(rows, length), key=str)
    assert remove_repeats(frame.filter("false")).count() == 0


def test_many_rows_of_one_id_are_judged_one_by_one(spark):
    passage = " ".join(f"shared{i}" for i in range(13))
    rows = [(1, passage)] + [
        (2, f"{passage} own{i}" if i % 2 else " ".join(f"own{i}_{j}" for j in range(14)))
        for i in range(20_000)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {tuple(r) for r in out.groupBy("doc_id", "n_words", "n_removed").count().collect()} == {
        (1, 13, 0, 1), (2, 14, 13, 10_000), (2, 14, 0, 10_000)}
