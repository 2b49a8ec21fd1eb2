"""The weak-label model: label estimates and held-out accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from netpulse.llm import quality

from ..conftest import data_dir


def test_labeller_accuracies_are_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(40_000) < 0.2
    accuracy = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(rng.random((40_000, 4)) < accuracy, truth[:, None], ~truth[:, None]) + 1
    patterns, counts = np.unique(np.column_stack((votes, np.zeros(40_000, int))), axis=0, return_counts=True)
    posterior, given = quality.estimate(patterns, counts.astype(float))
    assert np.allclose(given[1][:, quality.FAULT], accuracy, atol=0.03)
    assert posterior[(patterns[:, :4] == quality.FAULT).all(1)] > 0.99


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score(docs, labels.where("doc_id % 2 = 0")).withColumnRenamed("toxic", "p_toxic")
    rows = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert sum((r.low_quality < 0.5) == (r.quality == 1) for r in rows) > 0.97 * len(rows)
    clean = [r for r in rows if r.quality == 1 and r.toxic == 0]
    assert sum(r.kept for r in clean) > 0.98 * len(clean)
    assert sum(not r.kept for r in rows if r.toxic) > 0.5 * sum(r.toxic for r in rows)


def test_odd_rows_without_annotations(spark):
    noise = "of%%% the&&& er### " * 40  # made up for the test
    rows = [(1, None), (2, ""), (3, " \n"), (4, noise), (4, noise), (None, "plain words number nil and others that follow"), (5, "THE!! ER!! " * 40)]
    rows += [(i, f"plain words number {i} and others that follow here") for i in range(6, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit("clashing name"))
    kept = {r.doc_id: r.kept for r in quality.score(docs).collect()}
    assert kept[1] and kept[2] and kept[3] and kept[None] and not kept[4]
    left = quality.without_faults(docs)
    assert left.columns == docs.columns and left.where("doc_id is null").count() == 1
    assert quality.score(docs.limit(0)).count() == 0
