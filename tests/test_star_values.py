"""Star schema reports, layer counts and KPI targets against direct counts."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.plans import dashboards

from .conftest import data_dir

SMALL = "sf0.001"


def test_churn_of_current_customers(spark):
    groups = defaultdict(list)
    for r in jobs.subscriber_upsert(spark, data_dir(SMALL)).collect():
        groups[r.internet_service, r.contract_type, r.tenure_segment].append(r)
    rows = jobs.star_churn(spark, data_dir(SMALL)).collect()
    assert len(rows) == len(groups)
    for r in rows:
        group = groups[r.internet_service, r.contract_type, r.tenure_segment]
        churned = sum(bool(c.churn) for c in group)
        charges = [c.monthly_charges for c in group if c.monthly_charges is not None]
        assert (r.customers, r.churned) == (len(group), churned)
        assert float(r.churn_rate_pct) == pytest.approx(100 * churned / len(group), abs=0.006)
        if charges:
            assert float(r.avg_monthly_charges) == pytest.approx(sum(charges) / len(charges), abs=0.006)
    rates = [r.churn_rate_pct for r in rows]
    assert rates == sorted(rates, reverse=True)


def test_peak_hours(spark):
    groups = defaultdict(list)
    sessions = jobs.Layers(spark, data_dir(SMALL)).silver_sessions()
    for r in sessions.select(F.hour("event_timestamp").alias("hour"), F.date_format("event_timestamp", "EEEE").alias("day"), "latency_ms", "dropped_connection").collect():
        groups[r.hour, r.day].append(r)
    rows = jobs.star_peak_hours(spark, data_dir(SMALL)).collect()
    assert {(r.hour, r.day_name) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        group = groups[r.hour, r.day_name]
        drops = [s.dropped_connection for s in group if s.dropped_connection is not None]
        latency = [s.latency_ms for s in group if s.latency_ms is not None]
        assert float(r.avg_latency_ms) == pytest.approx(sum(latency) / len(latency), abs=0.006)
        assert float(r.drop_rate_pct) == pytest.approx(100 * sum(drops) / len(drops), abs=0.006)


def test_layer_row_counts(spark):
    folder = data_dir(SMALL)
    counts = {r.table_name: (r.layer, r.row_count) for r in jobs.layer_row_counts(spark, folder).collect()}
    raw = {"bronze_5g_network": "session_records", "bronze_signal_metrics": "signal_readings", "bronze_customer_churn": "subscriber_feed"}
    expected = {name: ("bronze", spark.read.parquet(f"{folder}/{feed}.parquet").count()) for name, feed in raw.items()}
    layers = jobs.Layers(spark, folder)
    sessions = layers.silver_sessions()
    expected["silver_network_performance"] = ("silver", sessions.count())
    expected["silver_signal_metrics"] = ("silver", layers.silver_signal().count())
    expected["silver_customer"] = ("silver", layers.silver_customers().count())
    hours = sessions.select("event_date", "event_hour", "location", "network_type", "carrier").distinct()
    expected["gold_network_kpis"] = ("gold", hours.count())
    assert len(counts) == 10 and expected.items() <= counts.items()


def test_kpi_targets(spark):
    network = spark.createDataFrame(
        [(1.99, "5G", 9.9, 29.9), (2.0, "5G", 10.0, 20.0), (5.0, "5G SA", 5.0, 30.0), (5.01, "4G", 1.0, 1.0), (None, "5G", None, 1.0)],
        "dropped_connection_rate_pct double, network_type string, p50_latency_ms double, p99_latency_ms double",
    ).selectExpr("*", "date'2025-03-01' AS event_date", "1 AS event_hour", "'a' AS location", "'b' AS carrier")
    signal = spark.createDataFrame([(50.1, 29.9), (50.1, 30.0), (None, 90.0)], "pct_excellent_signal double, pct_good_signal double")
    signal = signal.selectExpr("*", "date'2025-03-01' AS event_date", "1 AS event_hour", "'a' AS locality", "'5G' AS network_type_clean")
    rows = dashboards.kpi_targets(network, signal).collect()
    assert [(r.drop_rate_band, r.meets_latency_target) for r in rows if r.kind == "network"] == [
        ("excellent", True), ("normal", False), ("normal", False), ("problematic", None), (None, None),
    ]
    assert [r.meets_signal_target for r in rows if r.kind == "signal"] == [False, True, None]
