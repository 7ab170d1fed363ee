"""Similar documents against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from cohortlens.llm.similarity_join import COORDINATES, _candidates, similar_documents, without_near_copies
from cohortlens.llm.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def direct(rows):
    """Class and number of links of each row, from all pairs."""
    sets = {}
    for key, text in rows:
        words = tuple(WORD.findall((text or "").translate(str.maketrans("ABCXYZ", "abcxyz"))))
        if key is not None and words:
            n = min(5, len(words))
            sets.setdefault(words, [set(), {words[i:i + n] for i in range(len(words) - n + 1)}])[0].add(key)
    texts = list(sets)
    near = {t: [u for u in texts if u != t and len(sets[t][1] & sets[u][1])
                >= 0.8 * len(sets[t][1] | sets[u][1])] for t in texts}
    label = {t: min(sets[t][0]) for t in texts}
    before = None
    while label != before:
        before = label
        label = {t: min([label[t], *(label[u] for u in near[t])]) for t in texts}
    for key, text in rows:
        words = tuple(WORD.findall((text or "").translate(str.maketrans("ABCXYZ", "abcxyz"))))
        yield (key, label[words], len(near[words])) if key is not None and words else (key, key, 0)


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    shared = " ".join(rng.choices(vocabulary, k=30))
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(40, 200))
        rows.append((len(rows), " ".join(words) + " " + shared))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(edited) + " " + shared))
    base = rng.choices(vocabulary, k=150)  # a large group of near copies
    for i in range(520):
        edited = list(base)
        edited[rng.randrange(150)] = rng.choice(vocabulary)
        rows.append((len(rows), " ".join(edited)))
    rows += [(9000, None), (9001, ""), (9002, " ,. "), (None, rows[0][1]), (9003, "two words"),
             (9004, "Two, words!".replace("T", "t")), (9005, rows[3][1]), (4, rows[50][1]), (9006, "é")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as node")
    out = similar_documents(frame)
    assert out.columns == ["doc_id", "class_id", "n_links"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(direct(rows), key=str)
    assert similar_documents(frame.filter("false")).count() == 0


def test_finds_pairs_among_thousands_that_share_much(spark):
    # invented sketches: every text holds most of the same stock passages, and 300 have a near copy
    rng = np.random.default_rng(5)
    n, copies = 16_000, 300
    own = rng.integers(1000, 1 << 32, (n, COORDINATES), np.uint32)
    sketches = np.where(rng.random(own.shape) < 0.6, np.arange(COORDINATES, dtype=np.uint32), own)
    for i in range(copies):
        sketches[n - 1 - i] = sketches[i]
        sketches[n - 1 - i, rng.choice(COORDINATES, 12, replace=False)] = rng.integers(1000, 1 << 32, 12)
    nodes = spark.createDataFrame(pa.table({"node": np.arange(n), "sketch": [s.tobytes() for s in sketches]}))
    links = _candidates(stored(nodes), 0.8, 0.999).collect()
    group = list(range(n))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        group[top(a)] = top(b)
    assert len(links) < n / 2  # the others are no candidates
    assert sum(top(i) == top(n - 1 - i) for i in range(copies)) >= copies - 3


def test_keeps_one_row_of_each_class_under_repeated_ids(spark):
    base = [f"w{i}" for i in range(100)]
    near, alone = " ".join([*base[:-1], "other"]), " ".join(f"v{i}" for i in range(50))
    rows = [(1, " ".join(base)), (7, near), (7, alone), (7, "yet another text"), (7, alone), (7, ""),
            (None, alone)]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], rows[2], rows[3], rows[5], rows[6]], key=str)
