"""Jobs over the small tables: one row per document, digests as stated."""

from __future__ import annotations

import hashlib

import pytest

from netpulse.llm import jobs, privacy

from ..conftest import data_dir


@pytest.mark.parametrize("job", [jobs.personal_data, jobs.rule_ledger, jobs.repeated_lines, jobs.benchmark_overlap, jobs.source_mix, jobs.near_duplicates])
def test_one_row_per_document(spark, job):
    folder = data_dir("odd")
    rows = job(spark, folder).select("doc_id").collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in jobs.table(spark, folder, "documents").collect())


def test_personal_data_digest(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in jobs.table(spark, folder, "documents").collect()}
    for r in jobs.personal_data(spark, folder).collect():
        spans = privacy.entity_spans(texts[r.doc_id])
        written = ",".join(f"{privacy.KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == i for k, _, _ in spans) for i in range(4))
        assert written in r.spans or "term" in r.spans
