"""Round trips of token ids through the addressable codes."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netpulse.llm import token_codes as tc
from netpulse.sources.storage import new_run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a", "a  b", " a\n\n b\t c ", "x y 　z", "a\x1cb \x1f c", "It's 12,5 %%% ", "\n \n", "<|endoftext|> it", "a<|endoftext|>", "é\x85 ñ  k", "\x00 \x00"]


TOKENIZER = Tokenizer.from_file(PATH)


def direct(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


def test_pieces_give_the_ids_of_the_whole_text():
    encoder, rng = tc.PieceEncoder(PATH), random.Random(1)
    parts = [p for t in ODD for p in t] + ["the", " of", "ing", "'s", "été", "!!"]
    for text in ODD + ["".join(rng.choice(parts) for _ in range(60)) for _ in range(400)]:
        assert encoder.encode(text).tolist() == direct(text), repr(text)


def test_any_token_is_read_directly():
    rng = np.random.default_rng(4)
    ids = rng.integers(0, 1 << rng.integers(1, 32, 5000), dtype=np.uint64).astype(np.uint32)
    codes = tc.Codes(*tc.pack(ids))
    assert [codes[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    for a, b in [(0, 5000), (17, 17), (4999, 5000), (511, 4097)]:
        assert codes.slice(a, b).tolist() == ids[a:b].tolist()
    assert tc.Codes(*tc.pack(ids[:0])).slice(0, 0).tolist() == []


def test_dataset_round_trip(spark):
    rows = [(3 * i - 5, t) for i, t in enumerate(ODD * 3)] + [(1000, None), (999, "long " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clashing")).repartition(3)
    path = new_run_dir(spark, "tokens")
    tc.write_tokens(docs, path, PATH, end_id=2)
    got = sorted(tc.read_tokens(spark, path).collect())
    start = 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda x: x[0]), got, strict=True):
        ids = np.array([*direct(text or ""), 2], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_null_ids_and_empty_table(spark):
    path = new_run_dir(spark, "tokens")
    tc.write_tokens(spark.createDataFrame([(None, "a b"), (1, "a")], "doc_id long, text string"), path, PATH)
    assert [(r.doc_id, r.start, r.n_tokens) for r in tc.read_tokens(spark, path).orderBy("start").collect()] == [(None, 0, 2), (1, 2, 1)]
    path = new_run_dir(spark, "tokens")
    tc.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, PATH)
    assert tc.read_tokens(spark, path).count() == 0
