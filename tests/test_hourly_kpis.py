"""Hourly KPIs whose values come from sorted rows, against plain aggregates."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from netpulse.operators import kpis
from netpulse.sources.schemas import SILVER_SESSIONS


@pytest.fixture(scope="module")
def sessions(spark):
    rng = random.Random(5)
    latencies, devices = [None, float("nan"), *(i / 10 for i in range(1, 60))], [None, "a", "b", "c", ""]
    sites = [(rng.choice([0, 1]), rng.choice([None, "x", "y"])) for _ in range(400)]
    rows = [(hour, site, rng.choice(latencies), rng.choice(devices)) for hour, site in sites] + [(2, "z", None, None)]
    df = spark.createDataFrame(rows, "event_hour int, location string, latency_ms double, device_model string")
    return df.select(*[df[f.name] if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SESSIONS])


def test_percentiles_and_devices(sessions):
    names = ["p50_latency_ms", "p95_latency_ms", "p99_latency_ms"]
    exact = [kpis.percentile_exact("latency_ms", p).alias(n) for p, n in zip((0.5, 0.95, 0.99), names)]
    want = sessions.groupBy("event_hour", "location").agg(*exact, F.count_distinct("device_model").alias("unique_devices"))
    got = kpis.network_kpis(sessions).select(want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_sessions_are_shuffled_once(sessions, capsys):
    kpis.network_kpis(sessions).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
