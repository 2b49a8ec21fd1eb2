"""The full refresh: layer counts, the gate before gold, and the run lock."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from netpulse import jobs
from netpulse.operators.quality import QualityGateError
from netpulse.plans import refresh
from netpulse.sources import feeds
from netpulse.sources.storage import RunStamp, create_marker, remove_marker

from .compare import normalized
from .conftest import data_dir


def test_refresh_writes_every_layer(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = {r.table_name: r for r in refresh.full_refresh(spark, data_dir("sf0.001"), root, run_id="run00001").collect()}
    assert len(rows) == 10
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/session_records.parquet").count()
    assert rows["bronze_5g_network"].row_count == raw
    assert rows["silver_network_performance"].row_count <= raw
    assert {r.layer for r in rows.values()} == {"bronze", "silver", "gold"}
    assert os.path.isdir(f"{root}/gold/gold_network_kpis")
    assert spark.read.parquet(f"{root}/quality_log").count() == 31
    assert not [n for n in os.listdir(root) if n.startswith("_refresh.lock")]
    # Reports over the output root read gold, pruned, and equal those over the feeds.
    for report in (jobs.latency_timeline, jobs.signal_summary, jobs.churn_by_contract, jobs.customer_summary):
        assert normalized(report(spark, root).collect()) == normalized(report(spark, data_dir("sf0.001")).collect())
    plan = jobs.latency_timeline(spark, root)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "session_records" not in plan
    again = {r.table_name: r.row_count for r in refresh.full_refresh(spark, data_dir("sf0.001"), root).collect()}
    assert again == {k: v.row_count for k, v in rows.items()}


def test_failed_gate_leaves_gold_unwritten(spark, tmp_path):
    root = str(tmp_path / "lake")
    with pytest.raises(QualityGateError):
        refresh.full_refresh(spark, data_dir("odd"), root)
    assert os.path.isdir(f"{root}/silver") and not os.path.exists(f"{root}/gold")
    assert spark.read.parquet(f"{root}/quality_log").count() == 31
    assert not [n for n in os.listdir(root) if n.startswith("_refresh.lock")]


def test_one_run_at_a_time(spark, tmp_path):
    root = str(tmp_path / "lake")
    os.makedirs(root)
    lock = f"{root}/_refresh.lock"
    assert create_marker(spark, lock)
    with pytest.raises(refresh.RefreshAlreadyRunning):
        refresh.full_refresh(spark, data_dir("sf0.001"), root)
    remove_marker(spark, lock)


def test_a_dead_runs_lock_expires(spark, tmp_path):
    root = tmp_path / "lake"
    root.mkdir()
    lock = root / "_refresh.lock.0"
    lock.touch()
    a_day_ago = time.time() - 24 * 3600
    os.utime(lock, (a_day_ago, a_day_ago))
    with pytest.raises(refresh.RefreshAlreadyRunning):
        refresh.full_refresh(spark, data_dir("odd"), str(root), dead_after=dt.timedelta(hours=25))
    with pytest.raises(QualityGateError):  # it ran
        refresh.full_refresh(spark, data_dir("odd"), str(root), dead_after=dt.timedelta(hours=23))
    assert [p.name for p in root.glob("_refresh.lock*")] == [lock.name]


def test_raw_rows_are_stored_as_they_are_read(spark, tmp_path):
    parts = spark.range(0, 8, 1, 2).selectExpr("id", "'a' AS kind", "'f' AS source_file")
    run = RunStamp()
    stored, rows = feeds.ingest_bronze(spark, parts, str(tmp_path / "rows"), "rows_as_read", ["kind"], run, feeds.to_bronze(parts, run).schema)
    # Each reading task writes its own rows; none are moved to another.
    assert rows == 8 and len(stored.inputFiles()) == 2
