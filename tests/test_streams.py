"""Session streams: bronze and silver hops across stops and restarts, and
hourly event-time KPIs against a count event by event."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.sources.schemas import SESSION_EVENTS
from netpulse.streaming import sessions as st
from netpulse.streaming.live import LiveLayers

from .compare import normalized
from .conftest import data_dir


def _landing_in_chunks(spark, folder, chunks):
    """Split the event table into arrival-ordered files, as a collector
    would land them; returns the folders holding each file, in order."""
    events = spark.read.schema(SESSION_EVENTS).parquet(f"{data_dir('sf0.001')}/session_events.parquet")
    numbered = events.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    total = events.count()
    size = -(-total // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(folder, f"part-{i:03d}")
        part = numbered.filter((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)).drop("_i")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return events, paths


def test_bronze_and_silver_survive_restarts(spark, tmp_path):
    source = tmp_path / "staging"
    landing = tmp_path / "landing"
    os.makedirs(landing)
    events, parts = _landing_in_chunks(spark, str(source), 4)
    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    for i, part in enumerate(parts):
        # Files arrive one at a time; each run stops after what has arrived.
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(part, name), landing / f"events-{i:03d}.parquet")
        st.stream_bronze(
            st.read_stream_table(spark, str(landing)), bronze, str(tmp_path / "ck_b"), available_now=True
        ).awaitTermination()
        st.stream_silver(
            st.read_stream_table(spark, bronze), silver, str(tmp_path / "ck_s"), available_now=True
        ).awaitTermination()
    # A further restart with no new input adds nothing.
    st.stream_bronze(st.read_stream_table(spark, str(landing)), bronze, str(tmp_path / "ck_b"), available_now=True).awaitTermination()

    stored = spark.read.schema(SESSION_EVENTS).parquet(bronze)
    assert normalized(stored.collect()) == normalized(events.collect())
    kept = events.filter(F.coalesce((F.col("latency_ms") > 0) & (F.col("download_mbps") > 0), F.lit(False)))
    cleaned = spark.read.schema(st.SILVER_EVENTS).parquet(silver)
    assert normalized(cleaned.select(*SESSION_EVENTS.fieldNames()).collect()) == normalized(kept.collect())
    labels = cleaned.select("signal_strength_dbm", "signal_category").collect()
    assert all(r.signal_category == "Poor" for r in labels if r.signal_strength_dbm is None)


def _expected_sessions(events):
    """Sessions per window, location and type, counted event by event."""
    first = {}
    for e in events:
        if (e.latency_ms or 0) > 0 and (e.download_mbps or 0) > 0:
            if e.event_id not in first or e.arrived_at < first[e.event_id].arrived_at:
                first[e.event_id] = e
    counts = Counter()
    for e in first.values():
        if e.arrived_at - e.event_timestamp <= dt.timedelta(hours=2):
            counts[e.event_timestamp.replace(minute=0, second=0, microsecond=0), e.location, e.network_type] += 1
    return counts


def _counted(gold):
    rows = gold.collect()
    counts = {(r.window_start, r.location, r.network_type): r.sessions for r in rows}
    assert len(counts) == len(rows)  # each window once
    return counts


def test_hourly_windows_across_restarts(spark, tmp_path):
    events, parts = _landing_in_chunks(spark, str(tmp_path / "staging"), 3)
    landing = tmp_path / "landing" / "session_events.parquet"  # a folder of part files
    os.makedirs(landing)
    root = str(tmp_path / "stream")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(part, name), landing / f"part-{i:03d}.parquet")
    gold = _counted(jobs.stream_hourly_kpis(spark, str(landing.parent), root))
    assert gold == _expected_sessions(events.collect())
    # A run without new input changes nothing.
    assert _counted(jobs.stream_hourly_kpis(spark, str(landing.parent), root)) == gold


def _land(parts, landing, i):
    for name in os.listdir(parts[i]):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(parts[i], name), landing / f"part-{i:03d}.parquet")


def test_any_split_into_runs_gives_the_same_windows(spark, tmp_path):
    """Files that cut through hours and land in a wrong order, one per run."""
    events, parts = _landing_in_chunks(spark, str(tmp_path / "staging"), 5)
    landing = tmp_path / "landing" / "session_events.parquet"
    os.makedirs(landing)
    for i in (1, 0, 3, 2, 4):
        _land(parts, landing, i)
        gold = _counted(jobs.stream_hourly_kpis(spark, str(landing.parent), str(tmp_path / "stream")))
    assert gold == _expected_sessions(events.collect())


def test_windows_wait_for_their_last_arrival(spark, tmp_path):
    events, parts = _landing_in_chunks(spark, str(tmp_path / "staging"), 2)
    landing = tmp_path / "landing"
    os.makedirs(landing)
    _land(parts, landing, 0)
    silver = st.clean_events(st.read_stream_table(spark, str(landing)))
    path = str(tmp_path / "gold")
    st.stream_hourly_kpis(silver, path, str(tmp_path / "ck"), available_now=True).awaitTermination()
    arrived = spark.read.parquet(parts[0]).agg(F.max("arrived_at")).first()[0]
    ends = [r.window_end for r in st.read_hourly_kpis(spark, path).select("window_end").collect()]
    assert ends and max(ends) <= arrived - dt.timedelta(hours=2)


def test_live_layers_stop_and_resume(spark, tmp_path):
    events, parts = _landing_in_chunks(spark, str(tmp_path / "staging"), 3)
    landing = tmp_path / "landing"
    os.makedirs(landing)
    live = LiveLayers(spark, st.read_stream_table(spark, str(landing)), str(tmp_path / "live"))
    _land(parts, landing, 0)
    live.start()
    _land(parts, landing, 1)  # lands while the hops run
    live.queries[0].processAllAvailable()
    live.request_stop()
    live.run_until_stopped()
    assert not live.queries
    live.start()  # stopped again at once, whatever it is doing
    live.stop()
    _land(parts, landing, 2)
    live.catch_up()
    first = sorted(live.rows_per_date().collect())
    rows = events.collect()
    assert {r.event_date: r.bronze_rows for r in first} == Counter(e.event_timestamp.date() for e in rows)
    sessions = Counter()
    for (start, *_), n in _expected_sessions(rows).items():
        sessions[start.date()] += n
    assert {r.event_date: r.hourly_sessions for r in first if r.hourly_sessions} == sessions
    assert all(r.hourly_sessions <= r.silver_rows <= r.bronze_rows for r in first)
    live.catch_up()
    assert sorted(live.rows_per_date().collect()) == first


def test_redelivered_events_count_once_by_first_arrival(spark, tmp_path):
    gold = _counted(jobs.stream_hourly_kpis(spark, data_dir("odd"), str(tmp_path / "stream")))
    events = spark.read.schema(SESSION_EVENTS).parquet(f"{data_dir('odd')}/session_events.parquet").collect()
    assert gold == _expected_sessions(events)


def test_hourly_kpis_drop_late_events(spark):
    t0 = dt.datetime(2025, 5, 1, 10, 15, tzinfo=dt.timezone.utc)
    rows = [
        (1, t0, t0 + dt.timedelta(seconds=5), 10.0, 100.0, True),
        (1, t0, t0 + dt.timedelta(minutes=10), 10.0, 100.0, True),  # redelivered copy
        (2, t0, t0 + dt.timedelta(hours=3), 20.0, 100.0, False),  # over 2 hours late
        (3, t0, t0 + dt.timedelta(hours=2), 30.0, 50.0, None),  # exactly 2 hours: counts
    ]
    df = spark.createDataFrame(
        rows, "event_id bigint, event_timestamp timestamp, arrived_at timestamp, latency_ms double, "
        "download_mbps double, dropped_connection boolean"
    ).withColumn("location", F.lit("Site")).withColumn("network_type", F.lit("5G"))
    r = st.hourly_kpis(st.first_deliveries(df)).first()
    assert (r.sessions, r.avg_latency_ms, r.avg_download_mbps, r.dropped_connections, r.drop_rate_pct) == (
        2, 20.0, 75.0, 1, 50.0,
    )
