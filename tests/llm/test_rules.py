"""Rule measurements against a plain count, and policies over the ledger."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from netpulse.llm import rules

from ..conftest import data_dir


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, hit = {}, set()
    for i in range(len(w) - 7):
        seen.setdefault(tuple(w[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            hit.update(j for i in places for j in range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measurements_match_a_plain_count(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 50, "é|é\n\né|é\n x\xa0y \n"]
    texts += [" ".join(rng.choice("abcdefgh\n") for _ in range(rng.randrange(400))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("failed", F.lit("clashing"))
    got = {r.doc_id: tuple(r)[1:6] for r in rules.ledger(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: tuple(r)[1:6] for r in rules.measured(docs).collect()} == {i: plain(t) for i, t in texts.items()}


def test_good_documents_pass_and_bad_ones_fail(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    rows = rules.ledger(docs).join(labels, "doc_id").where("n_words >= 20")
    rate = {r.quality: r.share for r in rows.groupBy("quality").agg(F.avg(rules.passes(2).cast("int")).alias("share")).collect()}
    assert rate[1] > 0.99 and rate[0] < 0.05


def test_ablation_counts(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed int")
    got = {r.rule: (r.n_failed, r.n_only) for r in rules.ablation(rows, 1).collect()}
    assert got == {"few words": (3, 2), "repeated passages": (1, 0)}
    assert rules.ablation(rows.limit(0), 2).count() == 0
