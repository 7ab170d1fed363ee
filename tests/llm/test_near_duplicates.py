"""Near copies against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

from cohortlens.llm.jobs import near_copies
from cohortlens.llm.near_duplicates import STEP, VALUES, least_agreement, likely, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, percent=80):
    sets = []
    for _, text in rows:
        words = tuple(WORD.findall((text or "").translate(UPPER)))
        n = min(2, len(words))
        sets.append({words[i:i + n] for i in range(len(words) - n + 1)} if words else set())
    label = [key for key, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
             and rows[i][0] is not None and rows[j][0] is not None]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return [(key, len(s), c, c == key) for (key, _), s, c in zip(rows, sets, label, strict=True)]


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return words


def test_matches_all_pairs(spark, tmp_path):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(2000)]
    rows = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(5, 200))
        for _ in range(rng.choice([1, 1, 2, 3, 6])):
            rows.append(" ".join(edited(rng, words, rng.randint(0, len(words) // 15), vocabulary)))
    base = rng.choices(vocabulary, k=60)  # many texts at and around the threshold, in several groups
    rows += [" ".join(edited(rng, base, 3, vocabulary)) for _ in range(700)]
    rows += [rows[0]] * 40 + [None, "", " \t", "one", "One", "one two", "Élan\x0bvital", "x " * 100_000, "É", "é"]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 10))
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as id", "2 as node", "3 as set", "4 as n_shingles")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    out = near_copies(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, out.collect())) == direct(rows)


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a b c"), (1, "d e f"), (2, "A b\nc"), (None, "a b c"), (3, None), (3, None), (2, "A b\nc")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(map(tuple, near_duplicates(frame).collect()), key=str)
    assert out == sorted([(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True),
                          (3, 0, 3, True), (3, 0, 3, True), (2, 2, 1, False)], key=str)
    assert near_duplicates(frame.filter("false")).count() == 0


def test_pruning_misses_no_more_than_accepted():
    rng = np.random.default_rng(3)
    cuts = least_agreement(0.8, 0.01)
    assert [n for n, _ in cuts] == list(range(STEP, VALUES + 1, STEP))
    left = np.zeros((20_000, VALUES), np.uint16)
    survive = {s: len(likely(left, (rng.random(left.shape) > s).astype(np.uint16), cuts)) / len(left)
               for s in (0.5, 0.65, 0.8, 0.9)}
    assert survive[0.5] == 0 and survive[0.65] < 0.01 and survive[0.8] > 0.99 and survive[0.9] == 1
