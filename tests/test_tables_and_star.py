"""Table jobs (ingest, compaction, clustering, schema evolution, statistics,
inventory) and the star schema's laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.operators import kpis
from netpulse.sources import feeds

from .compare import normalized
from .conftest import data_dir

SMALL = "sf0.001"


def test_bronze_keeps_every_row_unchanged(spark):
    folder = data_dir(SMALL)
    bronze = jobs.ingest_bronze_sessions(spark, folder)
    raw = feeds.read_named_feed(spark, folder, feeds.SESSION_FEED)
    assert bronze.count() == raw.count()
    assert normalized(bronze.select(*raw.columns).collect()) == normalized(raw.collect())
    lineage = bronze.select("_batch_id", "_ingestion_timestamp", "_layer").distinct().collect()
    assert len(lineage) == 1 and len(lineage[0]._batch_id) == 8 and lineage[0]._layer == "bronze"
    assert bronze.filter(~F.col("_source_file").eqNullSafe(F.col("source_file"))).count() == 0
    assert spark.catalog.tableExists("netpulse.bronze_5g_network")


def test_clean_sessions_laws(spark):
    folder = data_dir("odd")
    silver = jobs.Layers(spark, folder).silver_sessions()
    keys = silver.groupBy("event_timestamp", "location", "device_model").count().filter("count > 1")
    assert keys.count() == 0
    assert silver.filter((F.col("latency_ms") <= 0) | (F.col("download_mbps") <= 0)).count() == 0
    assert silver.filter(F.col("location").isNull() | F.col("event_timestamp").isNull()).count() == 0


def test_add_nps_column_keeps_rows(spark):
    folder = data_dir(SMALL)
    out = jobs.add_nps_column(spark, folder)
    assert out.columns == ["event_timestamp", "location", "device_model", "nps_score"]
    assert out.filter(F.col("nps_score").isNotNull()).count() == 0
    assert out.count() == jobs.Layers(spark, folder).silver_sessions().count()
    cols = [c.name for c in spark.catalog.listColumns("netpulse.silver_network_performance")]
    assert "nps_score" in cols
    jobs.clean_sessions(spark, folder)
    assert spark.table("netpulse.silver_network_performance").where("nps_score is null").count() == out.count()


def test_column_stats_and_inventory(spark):
    folder = data_dir(SMALL)
    stats = {r.column_name: r for r in jobs.column_stats(spark, folder).collect()}
    gold = jobs.Layers(spark, folder).network_kpis()
    assert set(stats) == set(gold.columns) - {"_gold_timestamp"}
    assert stats["event_date"].data_type == "date" and len(stats["event_date"].min_value) == 10
    assert stats["total_sessions"].data_type == "bigint"
    assert stats["location"].distinct_count == gold.filter("location IS NOT NULL").select("location").distinct().count()
    inv = jobs.file_inventory(spark, folder).first()
    assert inv.row_count == gold.count() and inv.num_files >= inv.partition_count > 0


def test_star_daily_latency_equals_direct_grouping(spark):
    folder = data_dir(SMALL)
    via_star = jobs.star_daily_latency(spark, folder)
    sessions = jobs.Layers(spark, folder).silver_sessions().filter(F.year("event_date") == 2025)
    from netpulse.numeric import mean_r

    direct = sessions.groupBy(F.col("event_date").alias("date_actual"), "network_type", "carrier").agg(
        mean_r("latency_ms").alias("avg_latency_ms"),
        mean_r("download_mbps").alias("avg_download_mbps"),
        F.count(F.lit(1)).alias("session_count"),
    )
    assert normalized(via_star.collect()) == normalized(direct.collect())


def test_facts_have_no_orphans(spark):
    rows = jobs.orphan_keys(spark, data_dir(SMALL)).collect()
    assert len(rows) == 7
    assert all(r.orphans == 0 for r in rows)
    by = {(r.fact_table, r.key_column): r for r in rows}
    assert by[("fact_network_performance", "time_key")].null_keys == 0


def test_dimensions_are_unique(spark):
    folder = data_dir("odd")
    cells = jobs.cell_dimension(spark, folder)
    assert cells.select("cell_key").distinct().count() == cells.count()
    devices = jobs.device_dimension(spark, folder)
    assert devices.select("device_key").distinct().count() == devices.count()
    assert devices.filter(F.col("device_model").isNull()).count() == 0
    assert cells.filter(F.col("country") != "USA").count() == 0


def test_approximate_percentiles_within_rank_error(spark):
    sessions = jobs.Layers(spark, data_dir("sf0.01")).silver_sessions()
    approx = kpis.latency_percentiles(sessions, exact=False)
    exact = kpis.latency_percentiles(sessions, exact=True)
    joined = approx.alias("a").join(
        exact.alias("e"),
        F.col("a.location").eqNullSafe(F.col("e.location")) & F.col("a.network_type").eqNullSafe(F.col("e.network_type")),
    )
    ranked = sessions.select("location", "network_type", "latency_ms")
    for r in joined.select("a.*", F.col("e.p95_latency_ms").alias("x95")).limit(30).collect():
        vals = sorted(
            v.latency_ms for v in ranked.filter(F.col("location").eqNullSafe(r.location) & F.col("network_type").eqNullSafe(r.network_type)).collect()
            if v.latency_ms is not None
        )
        n = len(vals)
        if n == 0:
            continue
        exact_rank = vals.index(r.x95) + 1
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.p95_latency_ms]
        assert min(abs(k - exact_rank) for k in ranks) <= -(-0.001 * n // 1) + 1


def test_device_reach_error(spark):
    sessions = jobs.Layers(spark, data_dir("sf0.01")).silver_sessions()
    approx = kpis.hourly_device_reach(sessions)
    exact = sessions.groupBy("event_date", "event_hour", "location").agg(F.count_distinct("device_model").alias("n"))
    on = [F.col("a." + c).eqNullSafe(F.col("e." + c)) for c in ("event_date", "event_hour", "location")]
    joined = approx.alias("a").join(exact.alias("e"), on[0] & on[1] & on[2])
    bad = joined.filter(F.abs(F.col("approx_devices") - F.col("n")) > F.col("n") * 0.05).count()
    assert bad <= 0.05 * joined.count()


def test_csv_feed_binds_columns_by_position(spark, tmp_path):
    from netpulse.sources import schemas

    raw = feeds.read_named_feed(spark, data_dir(SMALL), feeds.SUBSCRIBER_FEED)
    path = str(tmp_path / "csv")
    # Headers are renamed on purpose: the declared schema binds by position.
    renamed = raw.toDF(*[f"Col {i}" for i in range(len(raw.columns))])
    renamed.write.option("header", True).csv(path)
    back = feeds.read_feed(spark, path, schemas.SUBSCRIBER_FEED, fmt="csv")
    assert back.columns == raw.columns and back.count() == raw.count()
    # The CSV writer trims outer spaces and writes empty text as NULL.
    ids = {r.customer_id.strip() for r in back.collect() if r.customer_id}
    assert ids == {r.customer_id.strip() for r in raw.collect() if r.customer_id and r.customer_id.strip()}
    assert back.filter("tenure IS NULL").count() == raw.filter("tenure IS NULL").count()
