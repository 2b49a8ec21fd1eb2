"""The pipeline over the small tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline

from ..conftest import data_dir


def test_stages_follow_each_other(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = corpus_pipeline.stored(docs, "test-pipeline")
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] > rows[3] > 0 and rows[4] > 0.8 * rows[3]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == rows[4]
