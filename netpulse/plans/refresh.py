"""The scheduled refresh: ingest three feeds, clean, gate on quality and write
the four KPI tables, clustered.

Layers meet only through stored tables, as in the scheduled job: silver
reads the bronze tables it just wrote and gold reads silver.  The quality
gate runs before any gold table is touched, so a failing check leaves gold
exactly as the previous run left it.  Every run marks the output root while it
works, which keeps a second refresh from running at the same time; the mark of
a run that died stops counting after ``DEAD_AFTER``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, kpis, layout, quality
from ..sources import feeds, schemas
from ..sources.storage import RunStamp, create_marker, make_folder, markers_beside, read_table, register_table, remove_marker, stored, write_table

GOLD_LAYOUT = {
    # gold table: (partition columns, clustering columns)
    "gold_network_kpis": (["event_date", "network_type"], ["carrier", "location"]),
    "gold_signal_quality": (["event_date", "network_type_clean"], ["locality"]),
    "gold_customer_experience": (["contract_type"], ["internet_service"]),
    "gold_churn_analysis": ([], ["contract_type", "internet_service"]),
}
SILVER_LAYOUT = {
    "silver_network_performance": (["event_date", "network_type"], schemas.SILVER_SESSIONS),
    "silver_signal_metrics": (["event_date", "network_type_clean"], schemas.SILVER_SIGNAL),
    "silver_customer": ([], schemas.SILVER_CUSTOMER),
}
#: Clustered copies that ``cluster_tables`` can write besides the gold tables'.
CLUSTERING = {**GOLD_LAYOUT, "silver_network_performance": (["event_date", "network_type"], ["location"])}


#: Longer than any refresh takes.
DEAD_AFTER = dt.timedelta(hours=24)


class RefreshAlreadyRunning(RuntimeError):
    """Another refresh holds the output root's lock."""


@dataclass
class RefreshPaths:
    root: str

    def table(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def quality_log(self) -> str:
        return f"{self.root.rstrip('/')}/quality_log"

    @property
    def lock(self) -> str:
        """Locks of single runs have this path and an ending of their own."""
        return f"{self.root.rstrip('/')}/_refresh.lock"


def layer_row_counts(tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each layer table (name -> (layer, DataFrame)), as one
    union of single-row aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count"
        )
        for name, (layer, df) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_tables(spark: SparkSession, tables: dict[str, DataFrame], dest_root: str) -> DataFrame:
    """Write a clustered copy of each table to ``dest_root/<name>`` and report
    row counts before and after with the files written."""
    rows = []
    for name, df in tables.items():
        partition_by, cluster_by = CLUSTERING[name]
        dest = f"{dest_root.rstrip('/')}/{name}"
        before = df.count()
        layout.cluster(df, dest, cluster_by, partition_by, before)
        inv = layout.file_inventory(spark, dest).first()
        rows.append((name, before, int(inv["row_count"] or 0), int(inv["num_files"] or 0)))
    return spark.createDataFrame(
        rows, "table_name string, row_count_before bigint, row_count_after bigint, files_after bigint"
    )


def full_refresh(
    spark: SparkSession, raw_folder: str, out_root: str, run_id: str | None = None, dead_after: dt.timedelta = DEAD_AFTER
) -> DataFrame:
    """Run the whole refresh and return one row per written table with its
    layer and row count.  Raises ``QualityGateError`` before gold when a
    check fails, and ``RefreshAlreadyRunning`` if another run began less than
    ``dead_after`` ago and has not ended.  Of two runs that begin at the same
    moment, one or both give way."""
    paths = RefreshPaths(out_root)
    lock = f"{paths.lock}.{uuid.uuid4().hex}"
    make_folder(spark, paths.root)
    create_marker(spark, lock)
    try:
        running = markers_beside(spark, lock, "_refresh.lock", dead_after)
        if running:
            raise RefreshAlreadyRunning(f"a refresh is already running on {out_root}: {', '.join(running)}")
        counts = _refresh(spark, raw_folder, paths, RunStamp(batch_id=run_id) if run_id else RunStamp())
        # Counted before the lock is released; one row per table.
        return spark.createDataFrame(counts.collect(), counts.schema)
    finally:
        remove_marker(spark, lock)


def _refresh(spark: SparkSession, raw_folder: str, paths: RefreshPaths, run: RunStamp) -> DataFrame:
    written: dict[str, tuple[str, DataFrame]] = {}

    bronze_schemas = {
        feeds.SESSION_FEED: schemas.BRONZE_SESSIONS,
        feeds.SIGNAL_FEED: schemas.BRONZE_SIGNAL,
        feeds.SUBSCRIBER_FEED: schemas.BRONZE_SUBSCRIBERS,
    }
    bronze = {}
    for feed, schema in bronze_schemas.items():
        table, partition_by = feeds.BRONZE_TABLES[feed]
        raw = feeds.read_named_feed(spark, raw_folder, feed)
        landed, _ = feeds.ingest_bronze(
            spark, raw, paths.table("bronze", table), table, partition_by, run, schema
        )
        bronze[feed] = landed
        written[table] = ("bronze", landed)

    silver_frames = {
        "silver_network_performance": cleaning.clean_sessions(bronze[feeds.SESSION_FEED], run.at),
        "silver_signal_metrics": cleaning.clean_signal(bronze[feeds.SIGNAL_FEED], run.at),
        "silver_customer": cleaning.clean_subscribers(bronze[feeds.SUBSCRIBER_FEED], run.at),
    }
    silver = {}
    for name, df in silver_frames.items():
        partition_by, schema = SILVER_LAYOUT[name]
        path = paths.table("silver", name)
        write_table(df, path, partition_by)
        register_table(spark, name, path)
        silver[name] = read_table(spark, path, schema)
        written[name] = ("silver", silver[name])

    results = quality.quality_results(
        silver["silver_signal_metrics"], silver["silver_network_performance"], silver["silver_customer"]
    ).cache()
    try:
        quality.append_quality_log(quality.as_log_rows(results, run.at), paths.quality_log)
        quality.quality_gate(results)
    finally:
        results.unpersist()

    gold_frames = {
        "gold_network_kpis": kpis.network_kpis(silver["silver_network_performance"], run.at),
        "gold_signal_quality": kpis.signal_quality_kpis(silver["silver_signal_metrics"], run.at),
        "gold_customer_experience": kpis.customer_experience(silver["silver_customer"], run.at),
        "gold_churn_analysis": kpis.churn_cohorts(silver["silver_customer"], run.at),
    }
    for name, df in gold_frames.items():
        partition_by, cluster_by = GOLD_LAYOUT[name]
        path = paths.table("gold", name)
        # Clustering reads its rows several times; the KPIs are computed once.
        layout.cluster(stored(df, name), path, cluster_by, partition_by)
        register_table(spark, name, path)
        written[name] = ("gold", read_table(spark, path, df.schema))

    return layer_row_counts(written)
