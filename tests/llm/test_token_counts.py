"""Token counts against the tokenizers library itself, on made-up texts."""

import os

import pytest
from tokenizers import Tokenizer

from occuspark.llm import token_counts

TEXTS = [
    "A plain sentence, isn't it?", "", None, " ", "\n\n", "don't DON'T I'll we've", "tab\tand\x0bother\x0cspace\r\nhere",
    "no break  wide \x1c file \x85 next", "é ́ alone, Å ﬁ ΣΑΣ İI", "123 4567 ½ ٣٤", "漢字かな交じり文 한국어",
    "<|endoftext|>", "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>", "<|endoftext", "😀👩‍👩‍👧 🇫🇷", "x" * 5000, "word " * 3000,
    "'s 't 're'", "a​b ﻿c", "same text", "same text",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_the_library(spark, monkeypatch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "x"), (2 ** 60 + 1, "a large id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, batch string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path, limit=100).collect()}
    library = Tokenizer.from_file(path)
    tokens = {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows}
    assert found == {i: (len((text or "").encode()), tokens[i], tokens[i] > 100) for i, text, _ in rows}


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0


def test_only_empty_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id bigint, text string").coalesce(1)
    assert sorted(map(tuple, token_counts.count_tokens(docs, path).collect())) == [(1, 0, 0, False), (2, 0, 0, False), (3, 2, 0, False)]
