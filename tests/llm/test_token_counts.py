"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkkpi.llm import token_counts as tc

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tc.TOKENIZER_FILE)
# Made-up texts around the splitting rules: contractions, runs of white space, digits, marks.
PARTS = ["don't", "we're", "'ll", "''s", " 's", "'r", "'", "\n", "  ", " ", "\t\n x", "12a", "é", "!?", "<|endoftext|>",
         " ", " ", "\x1c", "\x85", "漢字", "²", "😀", "a" * 300, "ſ", "'S", "́", "\x00"]


def _expected(texts):
    from tokenizers import Tokenizer

    return [len(e) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=30)), max_size=8))
def test_counts_equal_the_library(texts):
    assert tc._compiled(PATH).count(texts).tolist() == _expected(texts)


def test_chunks_and_long_texts():
    texts = ["we're  here'll\n\n 12 " * 4000, "", "x" * 5000, " " * 3000 + "y"]
    assert tc._compiled(PATH).count(texts).tolist() == _expected(texts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "it's <|endoftext|>"), (3, "ab " * 2000)]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_tokens", "text AS n_bytes")
    got = sorted(tuple(r) for r in tc.count_tokens(docs, PATH).collect())
    texts = [t or "" for _, t in rows]
    want = [(i, len(t.encode()), n, n > 1024) for (i, _), t, n in zip(rows, texts, _expected(texts))]
    assert got == sorted(want)
