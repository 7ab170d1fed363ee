"""Encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import byte_bpe
from cohortlens.llm.byte_bpe import ASCII_PRE_TOKEN, PRE_TOKEN, BpeColumns, ByteBpe

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a", "  two  spaces \n\n end ", "it's we'll I'D", "naïve café 日本語 🙂\U0001F469‍\U0001F680",
       "x<|endoftext|>y <|endoftext|>", "\x1c\x1c a\x85\x85b ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab" * 50,
       "\x00\x01", "1234567 3.14", "﻿word", "é"]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(VOCABULARY.read_text())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(VOCABULARY))


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60))
def test_any_text_matches_the_library_and_comes_back(bpe, library, text):
    ids = bpe.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_cut_characters_decode_as_the_library_does(bpe, library):
    ids = bpe.encode("日本語 🙂")
    for i in range(len(ids)):
        assert bpe.decode(ids[i:]) == library.decode(ids[i:], skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=127), max_size=40))
def test_plain_texts_are_cut_like_all_others(text):
    assert ASCII_PRE_TOKEN.findall(text) == PRE_TOKEN.findall(text)


def test_memory_is_bounded_and_changes_no_ids(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3000)
    bpe = ByteBpe(VOCABULARY.read_text())
    words = [f" word{i % 37} and{i % 11}" for i in range(500)] + [" " + "long" * 1000]
    for word in words:
        assert bpe.encode(word) == library.encode(word, add_special_tokens=False).ids
    assert len(bpe._memory) < 20 and len(bpe._memory._older) < 20


def test_columns(spark, bpe, library):
    columns = BpeColumns(spark, VOCABULARY)
    rows = [(i, t) for i, t in enumerate([*ODD, None, ODD[3], "word " * 100_000])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = df.select("doc_id", "text", columns.encode("text").alias("ids"))
    for row in out.select("*", columns.decode("ids").alias("back")).collect():
        text = row.text or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.back == text
    cut = spark.createDataFrame([([9, 158],), ([],), (None,), (bpe.encode("é")[:1] + bpe.encode("日")[:1],)], "ids array<int>")
    assert [r.back for r in cut.select(columns.decode("ids").alias("back")).collect()] == [
        library.decode(r.ids or [], skip_special_tokens=False) for r in cut.collect()]
    assert out.filter("false").select(columns.decode("ids")).count() == 0
