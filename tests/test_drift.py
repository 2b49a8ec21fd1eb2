"""Drift between landing weeks against a count of every value."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from netpulse import jobs
from netpulse.sources import feeds

from .conftest import data_dir


def order(x):
    return (1, 0.0) if x != x else (0, x)


def moved(now, then):
    """Distance of two lists of numbers or texts."""
    if not now or not then:
        return None
    text = isinstance(now[0], str)
    a, b = (Counter(v if text else order(float(v)) for v in values) for values in (now, then))
    if text:
        return sum(abs(a[v] / len(now) - b[v] / len(then)) for v in a | b) / 2
    most = x = y = 0
    for v in sorted(a | b):
        x, y = x + a[v], y + b[v]
        most = max(most, abs(x / len(now) - y / len(then)))
    return most


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_column_and_week(spark, scale):
    want = {}
    for feed in (feeds.SESSION_FEED, feeds.SIGNAL_FEED):
        raw = jobs.Layers(spark, data_dir(scale)).raw(feed)
        weeks = defaultdict(list)
        for r in raw.withColumn("file_time", raw.file_time.cast("long")).collect():
            day = dt.datetime.fromtimestamp(r.file_time, dt.timezone.utc).date()
            weeks[day - dt.timedelta(day.weekday())].append(r)
        ordered = sorted(weeks)
        for c in set(raw.columns) - {"record_time", "reading_time", "source_file", "file_time"}:
            for earlier, week in zip(ordered, ordered[1:]):
                then, now = ([r[c] for r in weeks[w]] for w in (earlier, week))
                known = [[v for v in side if v is not None] for side in (now, then)]
                want[feed, c, week] = (len(now), 100 - 100 * len(known[0]) / len(now), 100 - 100 * len(known[1]) / len(then), moved(*known))
    got = {(r.feed, r.column_name, r.week_start): r[3:] for r in jobs.feed_drift(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-9), key


def test_missing_and_odd_numbers(spark):
    from netpulse.operators.drift import feed_drift

    week = lambda i: dt.datetime(2025, 1, 6, 12) + dt.timedelta(weeks=i)
    nan = float("nan")
    rows = [(1.0, week(0)), (nan, week(0)), (nan, week(1)), (nan, week(1)), (None, week(2)), (-0.0, week(4)), (0.0, week(5))]
    got = feed_drift(spark.createDataFrame(rows, "x double, file_time timestamp"), ["file_time"]).orderBy("week_start").collect()
    assert [(r.week_start.day, r.drift) for r in got] == [(13, 0.5), (20, None), (3, None), (10, 0.0)]
