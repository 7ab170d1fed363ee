"""Benchmark windows found against a direct search of each document's words."""

from __future__ import annotations

import re

from cohortlens.llm.decontamination import mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def direct(docs, items):
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            iw = words(item)
            for s in range(max(len(iw) - 13, 0) + 1 if iw else 0):
                window = iw[s:s + 13]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item_id))
        yield doc_id, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_matches_a_direct_search(spark):
    passage = " ".join(f"w{i % 17}x{i % 5}" for i in range(40))
    items = [(1, passage), (2, "Short Élan item"), (10, "one"), (3, None), (4, " .,"), (1, passage),
             (5, "to be or not to be that is the question whether it is nobler"), (6, "the the the the")]
    docs = [(0, "before " + passage.upper() + " after " * 300), (1, passage[:40]), (2, None), (3, ""),
            (4, "a short Élan-item, a short élan item; SHORT Élan\nitem"), (5, "One! two one"),
            (6, "the " * 9), (7, "to be or not to be that is the question, whether it IS nobler " * 3),
            (0, "before " + passage.upper() + " after " * 300), (None, "nothing here " * 50 + "one")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n_words", "2 as extra")
    out = mark_contamination(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert out.columns == ["doc_id", "text", "extra", "n_words", "n_hit", "items", "contaminated"]
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in out.collect()]
    assert sorted(got, key=str) == sorted(direct(docs, items), key=str)
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.n_hit for r in mark_contamination(frame, none).collect())
    assert mark_contamination(frame.filter("false"),
                              spark.createDataFrame(items, "item_id long, text string")).count() == 0
