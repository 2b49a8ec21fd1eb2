"""Physical plans: pruning and pushdown reach the scan, top-k stays a top-k,
and no job drops into Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from netpulse import jobs
from netpulse.plans import dashboards
from netpulse.sources.storage import write_table

from .conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_gold_partition_filter_prunes_folders(spark, tmp_path):
    gold = jobs.Layers(spark, data_dir("sf0.001")).network_kpis()
    path = str(tmp_path / "gold")
    write_table(gold, path, ["event_date", "network_type"])
    stored = spark.read.parquet(path)
    text = plan(dashboards.latency_by_location(stored, "2025-05-15", "5G"))
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "(event_date#" in text and "= 2025-05-15)" in text
    assert "ReadSchema: struct<location:string,avg_latency_ms:double>" in text


def test_raw_scan_gets_filters_and_pruned_columns(spark):
    df = jobs.daypart_performance(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(location), IsNotNull(download_speed_mbps), IsNotNull(latency_ms)" in text


def test_date_filter_applies_before_the_dedup_shuffle(spark):
    tree = jobs.latency_timeline(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert tree.count("Aggregate [") == 2  # the dedup and the KPIs, no device count
    assert ">= 2025-05-01" in tree[tree.rindex("Aggregate [") :]


def test_top_k_is_not_a_full_sort(spark):
    text = plan(jobs.health_ranking(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "name",
    ["network_kpis", "signal_quality_kpis", "customer_experience", "quality_trend", "customer_history_scd2",
     "signal_vs_drops", "orphan_keys", "subscribers_as_of", "kpi_targets", "region_kpis"],
)
def test_no_python_in_plans(spark, name):
    folder = data_dir("sf0.001")
    fn = getattr(jobs, name)
    df = jobs.Layers(spark, folder).network_kpis() if name == "network_kpis" else fn(spark, folder)
    text = plan(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text
