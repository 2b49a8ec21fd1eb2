"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netpulse.llm import jobs
from netpulse.llm import token_counts as tc

from ..conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)
ODD = [
    None, "", " ", "  \n", "a  b", " a\n\n b\t c ", "x y 　z", "a\x1cb \x1f c", "It's we'll 'RE 12,5 %%%", "\x00 \x00", "é\x85 ñ",
    "a  <|endoftext|>  b<|endoftext|><|endoftext|>", "<|endoftext|", "aaaaaaa aaaa", "\U0001f600\U0001f600 सत",
]


def direct(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def test_counts_are_those_of_the_library():
    rng = random.Random(2)
    parts = [c for t in ODD if t for c in t] + ["the", " of", "ing", "'s", "été", "!!", "  ", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(90))) for _ in range(2000)]
    assert tc.TokenCounter(PATH).count(texts).tolist() == [*map(direct, texts)]


@pytest.mark.parametrize("window", [3, 7, 50])
def test_windows_cut_like_the_whole_text(window):
    rng = random.Random(window)
    for _ in range(500):
        text = "".join(rng.choice(["'", "l", "v", "e", " ", "  ", "\n", "1", "!", "re", "don"]) for _ in range(60))
        assert [p for pieces in tc.pretokens(text, window) for p in pieces] == tc.PRETOKEN.findall(text)


def test_documents(spark):
    docs = jobs.table(spark, data_dir("odd"), "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = jobs.document_tokens(spark, data_dir("odd")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n = direct(texts[r.doc_id])
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 1024)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    got = tc.with_token_counts(docs, PATH)
    assert got.columns == docs.columns
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {i: direct(t) for i, t in enumerate(ODD)}
    assert tc.with_token_counts(docs.limit(0), PATH).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        tc.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
