"""Quarantined rows: with the clean rows they are the whole feed."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from netpulse import jobs
from netpulse.operators import quarantine
from netpulse.sources import feeds
from netpulse.sources.storage import new_run_dir

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejected_and_clean_rows_are_all_rows(spark, scale):
    path = new_run_dir(spark, "quarantine")
    counts = jobs.quarantine_rejects(spark, data_dir(scale), path).collect()
    layers = jobs.Layers(spark, data_dir(scale))
    clean = {feeds.SESSION_FEED: layers.silver_sessions(), feeds.SIGNAL_FEED: layers.silver_signal(), feeds.SUBSCRIBER_FEED: layers.silver_customers()}
    for feed, kept in clean.items():
        raw = layers.raw(feed)
        assert sum(r.rejected_rows for r in counts if r.feed == feed) + kept.count() == raw.count()
        # Rows are stored as they landed, no more often than they did.
        assert spark.read.parquet(f"{path}/{feed}").select(*raw.columns).exceptAll(raw).isEmpty()


def test_reasons_and_files(spark):
    """Every session row judged one by one."""
    order = lambda v: tuple((x is not None, x if x is not None else 0) for x in v)
    counts, keys = Counter(), {}
    for r in jobs.Layers(spark, data_dir("sf0.01")).raw(feeds.SESSION_FEED).collect():
        readable = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}", r.record_time or "")
        if None in (r.record_time, r.location, r.download_speed_mbps, r.latency_ms):
            counts[r.source_file, "missing value"] += 1
        elif not readable:
            counts[r.source_file, "unreadable time"] += 1
        elif r.latency_ms <= 0 or r.download_speed_mbps <= 0:
            counts[r.source_file, "out of range"] += 1
        else:
            assert dt.datetime.fromisoformat(r.record_time)
            keys.setdefault((r.record_time, r.location, r.device_model), []).append(r)
    for rows in keys.values():
        nan_last = lambda r: order([float("inf") if isinstance(x, float) and x != x else x for x in r])
        for r in sorted(rows, key=nan_last)[1:]:
            counts[r.source_file, "duplicate"] += 1
    got = jobs.quarantine_rejects(spark, data_dir("sf0.01")).where(f"feed = '{feeds.SESSION_FEED}'").collect()
    assert {(r.source_file, r.reason): r.rejected_rows for r in got} == counts


def test_rows_alone_with_their_key_are_not_compared(spark, capsys):
    """Few keys repeat, so few rows are shuffled whole."""
    raw = jobs.Layers(spark, data_dir("sf0.001")).raw(feeds.SESSION_FEED)
    quarantine.with_reasons(raw, quarantine.rules(feeds.SESSION_FEED)).explain()
    assert "LeftSemi" in capsys.readouterr().out
