"""Text jobs and the corpus pipeline on small invented tables, with every column worked out plainly."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import jobs
from cohortlens.llm.decontamination import mark_contamination
from cohortlens.llm.edited_counts import edited_counts
from cohortlens.llm.line_dedup import remove_boilerplate

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BETWEEN_SPACES = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: a footer on all sites, near copies, a benchmark passage, very long and odd texts."""
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("river", "Stone", "walk", "élan", "seven") for b in range(80)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage = words(30)
    texts = [" ".join(words(60)) + "\n" for _ in range(40)]
    copied = words(120)
    texts += [" ".join([*copied[:i], "other", *copied[i + 1:]]) + "\n" for i in (5, 60, 110)]
    texts += [" ".join(words(20) + passage + words(20)) + "\n", " ".join(words(30_000)) + "\n"]
    rows = [(i, text + "The footer of every site", "en", f"s{i % 12}", len(text) + 24)
            for i, text in enumerate(texts)]
    rows += [(100, None, None, None, None), (101, "", "en", "s1", 0), (102, rows[3][1], "en", "s3", 1),
             (103, "Two words\x1c  here", "de", "rare", 3)]
    benchmark = [(7, " ".join(passage)), (8, "never seen anywhere at all"), (9, None), (10, "")]
    labels = [(i, i % 2, (i + 1) % 2) for i in range(40)]
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, values, shape in (
            ("documents", rows, SHAPE), ("benchmark", benchmark, "item_id long, text string"),
            ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(values, shape).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, rows, benchmark


def test_bpe_round_trip(spark, tables):
    folder, rows, _ = tables
    reference = Tokenizer.from_file(str(jobs.vocabulary_path()))
    expected = []
    for doc_id, text, *_ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))),
                         sha(reference.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, jobs.bpe_round_trip(spark, folder).collect())) == sorted(expected)


def test_benchmark_contamination(spark, tables):
    folder, rows, benchmark = tables
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, found = PLAIN.findall((text or "").translate(UPPER)), set(), set()
        at = defaultdict(list)
        for i in range(len(words)):
            at[words[i]].append(i)
        for item, item_text in benchmark:
            of_item = PLAIN.findall((item_text or "").translate(UPPER))
            for s in range(max(len(of_item) - 12, 1) if of_item else 0):
                window = of_item[s:s + 13]
                for i in at[window[0]]:
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item))
        expected.append((doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found))),
                         bool(hit) and 20 * len(hit) >= len(words)))
    assert sum(e[-1] for e in expected) == 1
    assert sorted(map(tuple, jobs.benchmark_contamination(spark, folder).collect())) == sorted(expected)


def test_repeated_passages(spark, tables):
    folder, rows, _ = tables
    seen, expected = set(), []
    for doc_id, text, *_ in rows:  # in the order of their ids
        words = BETWEEN_SPACES.findall(text or "")
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 13)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), sha(kept)))
    assert sum(e[2] > 0 for e in expected) >= 3
    assert sorted(map(tuple, jobs.repeated_passages(spark, folder).collect())) == sorted(expected)


def test_interleaved_shards(spark, tables):
    folder, rows, _ = tables
    out = jobs.interleaved_shards(spark, folder).collect()
    data = {r[0]: (r[1] or "").encode("utf-8") for r in rows}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in out} == {
        (i, len(t) + 8, zlib.crc32(t)) for i, t in data.items()}
    assert len(out) == len(rows) and {(r.law, r.grown_shard) for r in out} == {("rows", None)}
    counts = Counter(r.shard for r in out)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in out) == [(s, i) for s in sorted(counts) for i in range(counts[s])]


def test_input_columns_keep_their_values(spark, tables):
    folder, rows, _ = tables
    docs = spark.createDataFrame([r for r in rows if r[0] in (1, 2, 43)], SHAPE)
    clashing = ["text_key", "Shared_Lines", "kept", "counted", "places", "text_key_", "row"]
    docs = docs.selectExpr("*", *[f"doc_id * 10 + {i} as {c}" for i, c in enumerate(clashing)])
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    for out in (remove_boilerplate(docs, 2), mark_contamination(docs, benchmark),
                edited_counts(docs, jobs.vocabulary_path())):
        assert out.columns[:len(docs.columns)] == docs.columns
        for row in out.collect():
            assert [row[c] for c in clashing] == [row.doc_id * 10 + i for i in range(len(clashing))]


def test_pipeline_stages(spark, tables, monkeypatch):
    """Each stage after the first on its own input: what goes, and what stays as it was."""
    folder, rows, _ = tables
    added = ["score", "n_lines", "n_removed", "n_words", "n_hit", "items", "contaminated", "text_key", "row"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"'own' as {c}" for c in added])
    stages = dict(corpus_pipeline.STAGES)

    def after(name):
        out = stages[name](spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString()
        found = out.collect()
        assert all(r[c] == "own" for r in found for c in added)
        return {r.doc_id: r for r in found}

    cleaned = after("line dedup")
    assert {i: r.text for i, r in cleaned.items()} == {
        r[0]: r[1] and r[1].removesuffix("\nThe footer of every site") for r in rows}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in cleaned.values())
    assert set(rows_of := after("near copies")) == {r[0] for r in rows} - {41, 42, 102}
    assert all(rows_of[r[0]].text == r[1] for r in rows if r[0] in rows_of)
    assert set(after("decontamination")) == {r[0] for r in rows} - {43}

    monkeypatch.setattr(corpus_pipeline, "quality_score", lambda model: corpus_pipeline.F.when(
        corpus_pipeline.F.col("text").isNotNull(), 0.7).otherwise(0.69))
    monkeypatch.setattr(jobs, "trained_quality", lambda *_: None)
    assert set(after("quality")) == {r[0] for r in rows} - {100}

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(out) == {r[0] for r in rows} - {41, 42, 43, 100, 102}
    assert all(r.decodes and r.n_tokens == len(r.ids) for r in out.values())


def test_scores_of_every_document(spark, tables):
    folder, rows, _ = tables
    for job, threshold in ((jobs.quality_scores, 0.7), (jobs.toxicity_scores, 0.3)):
        out = {r.doc_id: r for r in job(spark, folder).collect()}
        assert set(out) == {r[0] for r in rows}
        for i, r in out.items():
            assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
            assert 0 <= r.score <= 1 and not math.isnan(r.score) and r.predicted == (r.score >= threshold)
