"""Counts after edits equal those of encoding the edited text anew."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.byte_bpe import ByteBpe
from cohortlens.llm.edited_counts import CountTree, edited_counts, redactions

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SOME_TEXT = st.text(st.sampled_from("ab'sl 1\n.é"), max_size=40)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(VOCABULARY.read_text())


@settings(max_examples=1500, deadline=None)
@given(SOME_TEXT, st.lists(st.tuples(st.integers(0, 45), st.integers(0, 9), SOME_TEXT), max_size=5))
def test_any_edits(bpe, text, edits):
    tree = CountTree(text, bpe.count_piece)
    for start, size, by in edits:
        tree.replace(start, start + size, by)
        text = text[:start] + by + text[start + size:]
        assert tree.text() == text
        assert tree.tokens == len(bpe.encode(text))


def test_only_the_neighbourhood_is_encoded(bpe):
    tree = CountTree("some words here " * 5000, bpe.count_piece)
    tree.replace(40_000, 40_003, "other")
    assert tree.encoded < 60


def test_close_edits_and_long_words_stay_cheap(bpe):
    # addresses made up for this test
    text = ",".join(f"a{i}@mail.example" for i in range(100_000))
    planned = list(redactions(text))
    tree = CountTree(text, bpe.count_piece)
    for edit in planned:
        tree.replace(*edit)
    assert len(planned) == 100_000 and tree.text() == ",".join(["[private]"] * 100_000)
    assert tree.encoded < 3 * len(text)
    assert list(redactions("Ab1+" * 250_000)) == []
    assert [e[:2] for e in redactions("x a@b.example+c@d.example y")] == [(2, 25)]


def test_documents(spark, bpe):
    # addresses and a password made up for this test
    rows = [(1, "write to ann@mail.example now"), (2, None), (3, ""), (4, "from 10.1.2.3, password=abc1 x"),
            (5, "plain words " * 20_000), (5, "plain")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as n_edits")
    out = edited_counts(frame, VOCABULARY)
    assert out.columns == ["doc_id", "text", "n_tokens", "n_edits", "n_tokens_edited", "n_encoded_again"]
    after = {1: "write to [private] now", 4: "from [private], password=[private] x"}
    for r in out.collect():
        assert r.n_tokens == len(bpe.encode(r.text or ""))
        assert r.n_tokens_edited == len(bpe.encode(after.get(r.doc_id, r.text or "")))
    assert edited_counts(frame.filter("false"), VOCABULARY).count() == 0
