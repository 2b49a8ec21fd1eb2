"""Data-quality checks, the gate and the daily pass-rate trend."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.operators import cleaning, quality
from netpulse.sources import feeds
from netpulse.sources.storage import RunStamp

from .conftest import data_dir


def run(spark, rows, schema, checks):
    df = spark.createDataFrame(rows, schema)
    return {r.check_name: r for r in quality.run_checks(df, "t", checks).collect()}


def test_reference_vectors(spark):
    got = run(spark, [("a",), (None,), ("c",)], "col_a string", [quality.not_null("col_a")])
    assert got["not_null(col_a)"].failed == 1
    got = run(spark, [(-75.0,), (-150.0,), (-90.0,), (-35.0,)], "signal double", [quality.value_range("signal", -140, -40)])
    assert got["range(signal,[-140,-40])"].failed == 2
    got = run(spark, [("5G",), ("4G",), ("WiFi",), ("LTE",)], "network_type string",
              [quality.accepted_values("network_type", quality.NETWORK_TYPES)])
    assert got["accepted_values(network_type)"].failed == 1


@pytest.mark.parametrize("nulls,status", [(0, "PASS"), (1, "WARN"), (2, "FAIL")])
def test_not_null_status_levels(spark, nulls, status):
    rows = [(None,)] * nulls + [("x",)] * (100 - nulls)
    got = run(spark, rows, "c string", [quality.not_null("c")])["not_null(c)"]
    assert (got.status, got.total, got.failed, got.threshold) == (status, 100, nulls, 99.0)


def test_empty_input(spark):
    got = run(spark, [], "c string, k string", [quality.not_null("c"), quality.no_duplicates(["k"])])
    assert got["not_null(c)"].status == "FAIL" and got["not_null(c)"].pass_rate == 0.0
    dup = got["no_duplicates(k)"]
    assert (dup.status, dup.pass_rate, dup.column_name, dup.details) == ("PASS", 0.0, None, "0 duplicate rows found")


def test_duplicates_nan_and_details(spark):
    rows = [("a", "x", 1.0), ("a", "x", float("nan")), (None, "x", -1.0), (None, "x", None)] + [
        (f"k{i}", "y", 2.0) for i in range(1500)
    ]
    got = run(
        spark,
        rows,
        "k string, g string, v double",
        [quality.no_duplicates(["k", "g"]), quality.positive_value("v"), quality.value_range("v", 0, 10),
         quality.accepted_values("g", ["x", "y"])],
    )
    dup = got["no_duplicates(k,g)"]
    assert (dup.passed, dup.failed, dup.total, dup.status) == (1502, 2, 1504, "WARN")
    assert dup.details == "2 duplicate rows found"
    pos = got["positive(v)"]  # NaN passes "> 0"
    assert (pos.total, pos.passed) == (1503, 1502)
    rng = got["range(v,[0,10])"]  # NaN fails a bounded range
    assert (rng.total, rng.passed) == (1503, 1501)
    assert got["accepted_values(g)"].details == "Allowed: ['x', 'y']"
    assert got["accepted_values(g)"].threshold == 0.0


def test_gate_names_failed_checks(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",)], "c string")
    results = quality.run_checks(df, "t", [quality.not_null("c")])
    with pytest.raises(quality.QualityGateError, match=r"t\.not_null\(c\)"):
        quality.quality_gate(results)
    ok = quality.run_checks(spark.createDataFrame([("x",)], "c string"), "t", [quality.not_null("c")])
    quality.quality_gate(ok)


def test_suites_have_31_checks(spark):
    folder = data_dir("sf0.001")
    layers = jobs.Layers(spark, folder)
    results = quality.quality_results(layers.silver_signal(), layers.silver_sessions(), layers.silver_customers())
    counts = {r.table_name: r["count"] for r in results.groupBy("table_name").count().collect()}
    assert counts == {"silver_signal_metrics": 9, "silver_network_performance": 12, "silver_customer": 10}


def test_quality_report_appends_log_and_gates(spark, tmp_path):
    log = str(tmp_path / "log")
    first = jobs.quality_report(spark, data_dir("sf0.01"), log_path=log)
    assert first.count() == 31
    jobs.quality_report(spark, data_dir("sf0.01"), log_path=log)
    assert quality.read_quality_log(spark, log).count() == 62
    # The odd tables carry enough missing contract types to fail a check.
    with pytest.raises(quality.QualityGateError, match="not_null"):
        jobs.quality_report(spark, data_dir("odd"), log_path=log)
    assert quality.read_quality_log(spark, log).count() == 93


def test_quality_trend_matches_rerunning_each_day(spark):
    """The change-event computation equals cleaning and checking each
    cumulative daily snapshot separately (brute force)."""
    folder = data_dir("sf0.001")
    run = RunStamp()
    bronze = feeds.to_bronze(feeds.read_named_feed(spark, folder, feeds.SESSION_FEED), run)
    trend = {(r.run_date, r.check_name): r for r in quality.quality_trend(bronze).collect()}
    dates = sorted({d for d, _ in trend})
    assert len(trend) == len(dates) * 12
    from netpulse.functions.features import utc_date

    previous = {}
    # Every seventh landing day and the last one, each rebuilt from scratch.
    checked = set(dates[::7]) | {dates[-1]}
    for day in dates:
        if day not in checked:
            for name in {n for d, n in trend if d == day}:
                previous[name] = trend[(day, name)].pass_rate
            continue
        snapshot = bronze.filter(utc_date("file_time") <= F.lit(day))
        checks = quality.session_checks(cleaning.clean_sessions(snapshot, run.at)).collect()
        for c in checks:
            r = trend[(day, c.check_name)]
            assert (r.pass_rate, r.status) == (c.pass_rate, c.status), (day, c.check_name)
            prev = previous.get(c.check_name)
            assert r.previous_pass_rate == prev
            if prev is not None:
                assert abs(r.change - (c.pass_rate - prev)) < 1e-9
            previous[c.check_name] = c.pass_rate


def test_cleaning_funnel_counts(spark):
    folder = data_dir("odd")
    rows = {(r.table_name, r.check_name): r for r in jobs.cleaning_funnel(spark, folder).collect()}
    assert len(rows) == 7
    raw = spark.read.parquet(f"{folder}/signal_readings.parquet").count()
    steps = ["Null removal", "Signal range (-140 to -40 dBm)", "Latency > 0", "Throughput >= 0"]
    entering = raw
    for s in steps:
        r = rows[("signal_metrics", s)]
        assert r.total == raw and r.failed == entering - r.passed
        entering = r.passed
    dedup = rows[("signal_metrics", "Deduplication")]
    assert dedup.total == entering
    assert dedup.passed == jobs.Layers(spark, folder).silver_signal().count()
    cust = rows[("customer", "CustomerID not null")]
    assert cust.total == spark.read.parquet(f"{folder}/subscriber_feed.parquet").count()


def test_null_counts_count_nan(spark):
    folder = data_dir("odd")
    rows = {(r.table_name, r.column_name): r for r in jobs.null_counts(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/session_records.parquet")
    want = raw.filter(F.col("download_speed_mbps").isNull() | F.isnan("download_speed_mbps")).count()
    got = rows[("session_records", "download_speed_mbps")]
    assert got.null_count == want and got.total == raw.count()
    assert len([k for k in rows if k[0] == "subscriber_feed"]) == 22
