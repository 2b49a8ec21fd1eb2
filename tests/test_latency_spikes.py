"""Latency spikes against a plain replay of every series."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from netpulse.plans import insights

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_spikes_equal_a_replay_per_series(spark):
    rng = random.Random(5)
    rows = []
    for location, kind in (("A", "5G"), ("A", None), ("B", "LTE"), ("steady", "LTE")):
        for hour in range(400):
            if rng.random() < 0.3:
                continue
            for _ in range(rng.randint(1, 3)):
                latency = 16.3 if location == "steady" else round(rng.uniform(10, 30) * (6 if rng.random() < 0.03 else 1), 1)
                at = START + timedelta(hours=hour, minutes=rng.randint(0, 59))
                rows.append((location, kind, at, latency, rng.choice(["High", "Low", None])))
    rows.append(("A", "5G", START + timedelta(hours=300), float("nan"), "High"))

    series = defaultdict(lambda: defaultdict(list))
    for location, kind, at, latency, level in rows:
        if latency == latency:
            series[location, kind][int((at - START).total_seconds() // 3600)].append((latency, level == "High"))
    expected = {}
    for key, hours in series.items():
        mean = {h: statistics.fmean(x for x, _ in got) for h, got in hours.items()}
        for h, got in hours.items():
            base = [b for b in hours if h - 168 <= b < h]
            if len(base) < 12 or key[0] == "steady":
                continue
            level = statistics.fmean(mean[b] for b in base)
            if mean[h] > level + 3 * statistics.stdev(mean[b] for b in base):
                before = [high for b in base for _, high in hours[b]]
                expected[(*key, h)] = (len(got), mean[h], level, 100 * statistics.fmean(x for _, x in got), 100 * statistics.fmean(before))

    schema = "location string, network_type string, event_timestamp timestamp, latency_ms double, congestion_level string"
    found = insights.latency_spikes(spark.createDataFrame(rows, schema)).selectExpr("*", "unix_seconds(hour_start) as at").collect()
    by_key = {(r.location, r.network_type, (r["at"] - int(START.timestamp())) // 3600): r for r in found}
    assert expected and by_key.keys() == expected.keys() and len(found) == len(expected)
    for key, values in expected.items():
        assert all(abs(x - y) < 0.00501 for x, y in zip(by_key[key][3:8], values))


def test_no_rows_give_no_spikes(spark):
    schema = "location string, network_type string, event_timestamp timestamp, latency_ms double, congestion_level string"
    assert insights.latency_spikes(spark.createDataFrame([], schema)).count() == 0
