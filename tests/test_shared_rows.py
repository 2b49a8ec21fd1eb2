"""Clean rows that several tables need are computed once and stored."""

from __future__ import annotations

from netpulse import jobs

from .conftest import data_dir


def reads(df, feed):
    return any(f"{feed}.parquet" in f for f in df.inputFiles())


def test_star_results_read_stored_clean_rows(spark):
    folder = data_dir("sf0.001")
    assert not reads(jobs.star_churn(spark, folder), "subscriber_feed")
    orphans = jobs.orphan_keys(spark, folder)
    assert not reads(orphans, "session_records") and not reads(orphans, "signal_readings")


def test_kpis_follow_from_the_stored_sessions(spark):
    layers = jobs.Layers(spark, data_dir("sf0.001"))
    direct = layers.network_kpis().drop("_gold_timestamp")
    layers.store_sessions()
    shared = layers.network_kpis().drop("_gold_timestamp")
    assert reads(direct, "session_records") and not reads(shared, "session_records")
    assert shared.exceptAll(direct).isEmpty() and direct.exceptAll(shared).isEmpty()
