"""Runnable jobs: each takes a Spark session and a landing folder holding the
raw tables (``session_records``, ``signal_readings``, ``subscriber_feed``,
``subscriber_updates``, ``session_events``, ``site_registry``) and returns the
job's result as a DataFrame.

Report jobs compose the layers in one lazy plan - raw feed, bronze, silver,
gold, report - so Catalyst prunes columns and pushes filters through every
layer.  Jobs whose product is a stored table write it under a fresh folder of
the shared lake root (see ``sources.storage``) and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import cell_plan, churn_model, cleaning, coverage, drift, increments, kpis, layout, quality, quarantine, retention, star, versions
from .plans import dashboards, insights, refresh
from .sources import feeds, schemas
from .sources.storage import (
    RunStamp,
    add_column,
    exists,
    is_folder,
    keep_plans_compiled,
    new_run_dir,
    read_table,
    register_table,
    shared_root,
    stored,
    write_table,
)
from .streaming import live
from .streaming import sessions as streams

log = logging.getLogger("netpulse")


class Layers:
    """Lazy bronze, silver and gold DataFrames of one folder.

    Gold comes from the stored tables when the folder is a refresh's output
    root, so reports read only the partitions and columns they need; from a
    landing folder it is derived from the raw feeds.
    """

    def __init__(self, spark: SparkSession, folder: str, run: RunStamp | None = None):
        self.spark, self.folder = spark, folder
        self.run = run or RunStamp()
        self._sessions: DataFrame | None = None
        keep_plans_compiled(spark)

    def raw(self, name: str) -> DataFrame:
        return feeds.read_named_feed(self.spark, self.folder, name)

    def bronze(self, name: str) -> DataFrame:
        return feeds.to_bronze(self.raw(name), self.run)

    def store_sessions(self) -> DataFrame:
        """Store the clean sessions; all that is derived later reads them."""
        self._sessions = stored(self.silver_sessions(), "sessions")
        return self._sessions

    def silver_sessions(self) -> DataFrame:
        if self._sessions is not None:
            return self._sessions
        return cleaning.clean_sessions(self.bronze(feeds.SESSION_FEED), self.run.at)

    def silver_signal(self) -> DataFrame:
        return cleaning.clean_signal(self.bronze(feeds.SIGNAL_FEED), self.run.at)

    def silver_customers(self) -> DataFrame:
        return cleaning.clean_subscribers(self.bronze(feeds.SUBSCRIBER_FEED), self.run.at)

    def _gold(self, name: str, build, silver, silver_schema) -> DataFrame:
        """A stored gold table, else ``build`` over the silver rows."""
        path = refresh.RefreshPaths(self.folder).table("gold", name)
        if not exists(self.spark, path):
            return build(silver())
        return read_table(self.spark, path, build(self.spark.createDataFrame([], silver_schema)).schema)

    def network_kpis(self, devices: bool = True) -> DataFrame:
        build = lambda silver: kpis.network_kpis(silver, self.run.at, devices)
        return self._gold("gold_network_kpis", build, self.silver_sessions, schemas.SILVER_SESSIONS)

    def signal_quality(self) -> DataFrame:
        build = lambda silver: kpis.signal_quality_kpis(silver, self.run.at)
        return self._gold("gold_signal_quality", build, self.silver_signal, schemas.SILVER_SIGNAL)

    def customer_experience(self) -> DataFrame:
        build = lambda silver: kpis.customer_experience(silver, self.run.at)
        return self._gold("gold_customer_experience", build, self.silver_customers, schemas.SILVER_CUSTOMER)

    def churn_cohorts(self) -> DataFrame:
        build = lambda silver: kpis.churn_cohorts(silver, self.run.at)
        return self._gold("gold_churn_analysis", build, self.silver_customers, schemas.SILVER_CUSTOMER)


# ------------------------------------------------------------------ bronze

def _ingest(spark: SparkSession, folder: str, feed: str, schema) -> DataFrame:
    table, partition_by = feeds.BRONZE_TABLES[feed]
    out = new_run_dir(spark, table)
    layers = Layers(spark, folder)
    stored, rows = feeds.ingest_bronze(spark, layers.raw(feed), out, table, partition_by, layers.run, schema)
    log.info("%s: %d rows loaded (batch %s)", table, rows, layers.run.batch_id)
    return stored


def ingest_bronze_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw session feed into the bronze table with lineage columns."""
    return _ingest(spark, folder, feeds.SESSION_FEED, schemas.BRONZE_SESSIONS)


def ingest_bronze_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw signal feed into the bronze table with lineage columns."""
    return _ingest(spark, folder, feeds.SIGNAL_FEED, schemas.BRONZE_SIGNAL)


def ingest_bronze_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw subscriber extract into the bronze table with lineage columns."""
    return _ingest(spark, folder, feeds.SUBSCRIBER_FEED, schemas.BRONZE_SUBSCRIBERS)


def csv_feed_load(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the headed CSV files of ``folder/<feed>`` into the three bronze
    tables; rows and filled fields per file.

    The tables are not partitioned: folder names cannot tell empty text from
    NULL."""
    root, run, report = out_root or new_run_dir(spark, "bronze"), RunStamp(), None
    for feed, (table, _) in feeds.BRONZE_TABLES.items():
        raw = feeds.read_csv_feed(spark, f"{folder.rstrip('/')}/{feed}", feed)
        stored_rows, _ = feeds.ingest_bronze(spark, raw, f"{root}/{table}", table, [], run, feeds.to_bronze(raw, run).schema)
        part = feeds.csv_load_report(stored_rows, feed)
        report = part if report is None else report.unionAll(part)
    return report


# ------------------------------------------------------------------ silver

def _write_and_read(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str], schema) -> DataFrame:
    out = new_run_dir(spark, table)
    write_table(df, out, partition_by)
    register_table(spark, table, out)
    return read_table(spark, out, schema)


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze sessions into the silver session table (stored, partitioned
    by event date and network type)."""
    df = Layers(spark, folder).silver_sessions()
    return _write_and_read(
        spark, df, "silver_network_performance", ["event_date", "network_type"], schemas.SILVER_SESSIONS
    )


def clean_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze signal rows into the silver signal table (stored,
    partitioned by event date and network family)."""
    df = Layers(spark, folder).silver_signal()
    return _write_and_read(
        spark, df, "silver_signal_metrics", ["event_date", "network_type_clean"], schemas.SILVER_SIGNAL
    )


def clean_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze subscriber rows into the silver customer table (stored)."""
    df = Layers(spark, folder).silver_customers()
    stored = _write_and_read(spark, df, "silver_customer", [], schemas.SILVER_CUSTOMER)
    rate = cleaning.overall_churn_rate(stored).first()
    log.info("silver_customer: %d customers, overall churn rate %.2f%%", rate.customers, rate.churn_rate_pct)
    return stored


def overall_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean subscribers who churned."""
    return cleaning.overall_churn_rate(Layers(spark, folder).silver_customers())


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and removed per cleaning step of the three silver jobs."""
    layers = Layers(spark, folder)
    return cleaning.cleaning_funnel(
        layers.bronze(feeds.SIGNAL_FEED), layers.bronze(feeds.SESSION_FEED), layers.bronze(feeds.SUBSCRIBER_FEED)
    )


def quarantine_rejects(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store every raw row that cleaning drops with its reason; rows per feed,
    landing file and reason."""
    layers = Layers(spark, folder)
    raw = {name: layers.raw(name) for name in (feeds.SESSION_FEED, feeds.SIGNAL_FEED, feeds.SUBSCRIBER_FEED)}
    return quarantine.quarantine(raw, path or new_run_dir(spark, "quarantine"))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the three raw feeds."""
    layers = Layers(spark, folder)
    return cleaning.null_counts(
        {name: layers.raw(name) for name in (feeds.SESSION_FEED, feeds.SIGNAL_FEED, feeds.SUBSCRIBER_FEED)}
    )


# -------------------------------------------------------------------- gold

def network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly network KPI table (stored, partitioned by date and network type)."""
    df = Layers(spark, folder).network_kpis()
    return _write_and_read(spark, df, "gold_network_kpis", ["event_date", "network_type"], _schema_of(df))


def signal_quality_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly signal-quality table (stored, partitioned by date and family)."""
    df = Layers(spark, folder).signal_quality()
    return _write_and_read(spark, df, "gold_signal_quality", ["event_date", "network_type_clean"], _schema_of(df))


def customer_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segment table (stored, partitioned by contract type)."""
    df = Layers(spark, folder).customer_experience()
    return _write_and_read(spark, df, "gold_customer_experience", ["contract_type"], _schema_of(df))


def churn_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Churn cohort table (stored, unpartitioned)."""
    df = Layers(spark, folder).churn_cohorts()
    return _write_and_read(spark, df, "gold_churn_analysis", [], _schema_of(df))


def _schema_of(df: DataFrame):
    return df.schema


def latency_percentiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact latency percentiles per location and network type."""
    return kpis.latency_percentiles(Layers(spark, folder).silver_sessions(), exact=True)


def latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles per location and network type."""
    return kpis.latency_percentiles(Layers(spark, folder).silver_sessions(), exact=False)


def daily_network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Session-weighted network KPIs per day."""
    return kpis.period_network_kpis(Layers(spark, folder).silver_sessions(), "day")


def monthly_network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Session-weighted network KPIs per calendar month."""
    return kpis.period_network_kpis(Layers(spark, folder).silver_sessions(), "month")


def hourly_device_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct device models per location and hour."""
    return kpis.hourly_device_reach(Layers(spark, folder).silver_sessions())


# -------------------------------------------------------------- dashboards

def _net(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).network_kpis(devices=False)


def _sig(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).signal_quality()


def _cx(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).customer_experience()


def _coh(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).churn_cohorts()


def network_headline(spark, folder):
    """One-row headline of the hourly network KPI table."""
    return dashboards.network_headline(_net(spark, folder))


def churn_headline(spark, folder):
    """One-row headline of the churn cohort table."""
    return dashboards.churn_headline(_coh(spark, folder))


def latency_by_location(spark, folder, event_date=None, network_type=None):
    """Mean hourly latency per location, optionally for one date and network type."""
    return dashboards.latency_by_location(_net(spark, folder), event_date, network_type)


def latency_timeline(spark, folder, as_of=dashboards.DEFAULT_AS_OF):
    """Recent hourly latency rows with a date-hour label."""
    return dashboards.latency_timeline(_net(spark, folder), as_of)


def throughput_trend(spark, folder, as_of=dashboards.DEFAULT_AS_OF):
    """Recent daily throughput per network type."""
    return dashboards.throughput_trend(_net(spark, folder), as_of)


def drop_rate_by_location(spark, folder, as_of=dashboards.DEFAULT_AS_OF):
    """Recent drop rate per location, network type and carrier, worst first."""
    return dashboards.drop_rate_by_location(_net(spark, folder), as_of)


def health_ranking(spark, folder, k: int = 20):
    """The k healthiest location, network type and carrier combinations."""
    return dashboards.health_ranking(_net(spark, folder), k)


def hourly_heatmap(spark, folder):
    """Network performance by hour of day."""
    return dashboards.hourly_heatmap(_net(spark, folder))


def carrier_comparison(spark, folder, as_of=dashboards.DEFAULT_AS_OF):
    """Recent carrier and network type comparison, fastest first."""
    return dashboards.carrier_comparison(_net(spark, folder), as_of)


def vonr_adoption(spark, folder):
    """Daily VoNR share of the two 5G network types."""
    return dashboards.vonr_adoption(_net(spark, folder))


def network_summary(spark, folder, as_of=dashboards.DEFAULT_AS_OF):
    """One-row recent fleet summary."""
    return dashboards.network_summary(_net(spark, folder), as_of)


def signal_vs_throughput(spark, folder):
    """Hourly signal rows with their category, strongest first."""
    return dashboards.signal_vs_throughput(_sig(spark, folder))


def signal_distribution(spark, folder):
    """Category shares of the hourly signal rows, best score first."""
    return dashboards.signal_distribution(_sig(spark, folder))


def signal_trend(spark, folder):
    """Daily signal trend per network family."""
    return dashboards.signal_trend(_sig(spark, folder))


def throughput_by_signal_band(spark, folder):
    """Throughput and latency per signal band."""
    return dashboards.throughput_by_signal_band(_sig(spark, folder))


def instrument_comparison(spark, folder):
    """Hourly rows where two instruments both recorded, largest gap first."""
    return dashboards.instrument_comparison(_sig(spark, folder))


def signal_summary(spark, folder):
    """One-row fleet signal summary."""
    return dashboards.signal_summary(_sig(spark, folder))


def churn_by_contract(spark, folder):
    """Churn and retention by contract type."""
    return dashboards.churn_by_contract(_cx(spark, folder))


def churn_by_revenue_band(spark, folder):
    """Churn, charges, value and risk by revenue segment."""
    return dashboards.churn_by_revenue_band(_cx(spark, folder))


def clv_by_tenure(spark, folder):
    """Lifetime value by tenure segment and contract."""
    return dashboards.clv_by_tenure(_cx(spark, folder))


def churn_by_internet_service(spark, folder):
    """Churn, revenue and service uptake by internet service."""
    return dashboards.churn_by_internet_service(_cx(spark, folder))


def risk_tier_distribution(spark, folder):
    """Cohorts, customers, churn and revenue at risk per risk tier."""
    return dashboards.risk_tier_distribution(_coh(spark, folder))


def revenue_at_risk(spark, folder, k: int = 20):
    """The k cohorts with the most monthly revenue at risk."""
    return dashboards.revenue_at_risk(_coh(spark, folder), k)


def customer_summary(spark, folder):
    """One-row customer base summary."""
    return dashboards.customer_summary(_coh(spark, folder))


#: Dashboard page and gold table -> the reports that it shows.
DASHBOARDS = {
    ("Network Performance", "gold_network_kpis"): [
        latency_timeline, throughput_trend, drop_rate_by_location, health_ranking,
        hourly_heatmap, carrier_comparison, vonr_adoption, network_summary,
    ],
    ("Signal Quality", "gold_signal_quality"): [
        signal_vs_throughput, signal_distribution, signal_trend, throughput_by_signal_band, instrument_comparison, signal_summary,
    ],
    ("Customer Experience", "gold_customer_experience"): [churn_by_contract, churn_by_revenue_band, clv_by_tenure, churn_by_internet_service],
    ("Customer Experience", "gold_churn_analysis"): [risk_tier_distribution, revenue_at_risk, customer_summary],
}


def dashboard_refresh(spark: SparkSession, folder: str, root: str | None = None, as_of=dashboards.DEFAULT_AS_OF) -> DataFrame:
    """Publish all dashboard results from the gold tables stored under ``root``
    (first stored there from ``folder`` if missing); rows per dashboard."""
    root = (root or new_run_dir(spark, "dashboards")).rstrip("/")
    layers, paths = Layers(spark, folder), refresh.RefreshPaths(root)
    gold = {
        "gold_network_kpis": layers.network_kpis,
        "gold_signal_quality": layers.signal_quality,
        "gold_customer_experience": layers.customer_experience,
        "gold_churn_analysis": layers.churn_cohorts,
    }
    for name, build in gold.items():
        if not exists(spark, f"{paths.table('gold', name)}/_SUCCESS"):
            write_table(build(), paths.table("gold", name))
    reports = [(page, table, report) for (page, table), several in DASHBOARDS.items() for report in several]

    def publish(report) -> int:
        takes_date = "as_of" in report.__code__.co_varnames[: report.__code__.co_argcount]
        result = report(spark, root, as_of=as_of) if takes_date else report(spark, root)
        path = f"{root}/published/{report.__name__}"
        # Files do not keep an order by themselves.
        write_table(result.withColumn("_position", F.monotonically_increasing_id()), path)
        return spark.read.parquet(path).count()

    with ThreadPoolExecutor(4) as pool:
        # Most dashboards are small and leave cores idle, so some are written side by side.
        jobs = [pool.submit(inheritable_thread_target(spark)(publish), report) for *_, report in reports]
        counts = [job.result() for job in jobs]
    for *_, report in reports:
        register_table(spark, f"dashboard_{report.__name__}", f"{root}/published/{report.__name__}")
    rows = [(report.__name__, page, table, count) for (page, table, report), count in zip(reports, counts)]
    return spark.createDataFrame(rows, "dashboard string, page string, gold_table string, row_count bigint")


def published_dashboard(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published dashboard result, in its order."""
    return spark.read.parquet(f"{root.rstrip('/')}/published/{name}").orderBy("_position").drop("_position")


def kpi_targets(spark, folder):
    """Hourly network and signal rows flagged against the KPI targets."""
    layers = Layers(spark, folder)
    return dashboards.kpi_targets(layers.network_kpis(), layers.signal_quality())


# ---------------------------------------------------------------- insights

def signal_vs_drops(spark, folder):
    """Poor-signal share against drop rate per location and network family."""
    layers = Layers(spark, folder)
    return insights.signal_vs_drops(layers.silver_signal(), layers.silver_sessions())


def latency_spikes(spark, folder):
    """Hours when a location's latency jumps far above its own recent level."""
    return insights.latency_spikes(Layers(spark, folder).silver_sessions())


def daypart_performance(spark, folder):
    """Latency, drop rate and quality index by part of day."""
    return insights.daypart_performance(Layers(spark, folder).silver_sessions())


def generation_comparison(spark, folder):
    """5G against 4G/LTE sessions."""
    return insights.generation_comparison(Layers(spark, folder).silver_sessions())


def critical_cohorts(spark, folder):
    """Churn by payment method and tech support."""
    return insights.critical_cohorts(Layers(spark, folder).silver_customers())


def churn_cohort_search(spark, folder):
    """Critical churn cohorts among all combinations of up to three traits."""
    return retention.critical_cohorts(Layers(spark, folder).silver_customers())


def customer_future_value(spark, folder):
    """Every customer's expected further months and their discounted charges."""
    return retention.future_value(Layers(spark, folder).silver_customers())


def coverage_gaps(spark, folder):
    """Measured signal on a grid of small squares, with the nearest site."""
    layers = Layers(spark, folder)
    return coverage.coverage_gaps(layers.silver_signal(), layers.raw(feeds.SITE_FEED))


def small_cell_plan(spark, folder):
    """The 20 places where new small cells would reach the most poor signal."""
    return cell_plan.small_cell_plan(Layers(spark, folder).silver_signal())


def feed_drift(spark, folder):
    """How far each column of the session and signal feeds moved from one
    landing week to the next.  Event times and file columns move by nature."""
    layers, found = Layers(spark, folder), []
    for feed, time in ((feeds.SESSION_FEED, "record_time"), (feeds.SIGNAL_FEED, "reading_time")):
        moved = drift.feed_drift(layers.raw(feed), [time, "source_file", "file_time"])
        found.append(moved.select(F.lit(feed).alias("feed"), "*"))
    return found[0].unionAll(found[1])


def churn_scores(spark, folder, model_path: str | None = None):
    """Churn probability of every customer, by models that did not see them;
    the model for later customers is stored."""
    customers = stored(Layers(spark, folder).silver_customers(), "customers")
    return churn_model.churn_scores(customers, model_path or f"{new_run_dir(spark, 'churn_model')}/model")


# ----------------------------------------------------------------- quality

def signal_checks(spark, folder):
    """The nine checks on the clean signal table."""
    return quality.signal_checks(Layers(spark, folder).silver_signal())


def session_checks(spark, folder):
    """The twelve checks on the clean session table."""
    return quality.session_checks(Layers(spark, folder).silver_sessions())


def subscriber_checks(spark, folder):
    """The ten checks on the clean customer table."""
    return quality.subscriber_checks(Layers(spark, folder).silver_customers())


def quality_trend(spark, folder):
    """Each session check's pass rate across daily refreshes."""
    return quality.quality_trend(Layers(spark, folder).bronze(feeds.SESSION_FEED))


def quality_report(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Run all 31 checks, append them to the quality log and stop the run if
    any check failed.  Returns this run's log rows; after writing the log it
    raises ``QualityGateError`` naming every FAIL check."""
    layers = Layers(spark, folder)
    results = quality.quality_results(
        layers.silver_signal(), layers.silver_sessions(), layers.silver_customers()
    ).cache()
    try:
        log_path = log_path or f"{shared_root(spark)}/netpulse/quality_log"
        quality.append_quality_log(quality.as_log_rows(results, layers.run.at), log_path)
        totals = quality.status_totals(results)
        log.info("quality checks: %(PASS)d PASS, %(WARN)d WARN, %(FAIL)d FAIL", totals)
        quality.quality_gate(results)
    finally:
        results.unpersist()
    stored = quality.read_quality_log(spark, log_path)
    this_run = stored.filter(F.col("run_timestamp") == F.lit(layers.run.at).cast("timestamp"))
    return this_run.select(*schemas.QUALITY_LOG.fieldNames())


# ----------------------------------------------------------- whole refresh

def full_refresh(spark: SparkSession, folder: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Ingest, clean, gate, aggregate and cluster; rows per written table."""
    return refresh.full_refresh(spark, folder, out_root or new_run_dir(spark, "refresh"), run_id)


def incremental_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the stored clean session and hourly KPI tables up to date, one
    landing date after the other; what each changed per event date.  With the
    ``root`` of earlier runs only new rows change anything."""
    layers = Layers(spark, folder)
    tables = increments.session_tables(spark, root or new_run_dir(spark, "incremental"))
    raw, landed = layers.raw(feeds.SESSION_FEED), new_run_dir(spark, "landed_sessions")
    increments.split_by_landing(raw, landed)
    return increments.refresh_days(tables, landed, increments.landing_dates(raw), layers.run)


def withdraw_landing_files(spark: SparkSession, folder: str, landed_on: dt.date = dt.date(2025, 4, 15)) -> DataFrame:
    """Take one landing date's faulty session files out of the stored clean
    session and hourly KPI tables; what went and what stayed per event date."""
    layers = Layers(spark, folder)
    tables = increments.session_tables(spark, new_run_dir(spark, "withdrawal"))
    raw, landed = layers.raw(feeds.SESSION_FEED), new_run_dir(spark, "landed_sessions")
    increments.split_by_landing(raw, landed)
    increments.add_sessions(tables, layers.bronze(feeds.SESSION_FEED), layers.run)
    return increments.withdraw_day(tables, landed, landed_on, layers.run)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the ten bronze, silver and gold tables of a refresh.

    The three silver tables are persisted while they are counted, so each
    is cleaned once and feeds both its own count and the gold tables'."""
    layers = Layers(spark, folder)
    silver = {
        "silver_signal_metrics": layers.silver_signal().persist(),
        "silver_network_performance": layers.silver_sessions().persist(),
        "silver_customer": layers.silver_customers().persist(),
    }
    try:
        counts = refresh.layer_row_counts(
            {
                "bronze_signal_metrics": ("bronze", layers.bronze(feeds.SIGNAL_FEED)),
                "bronze_5g_network": ("bronze", layers.bronze(feeds.SESSION_FEED)),
                "bronze_customer_churn": ("bronze", layers.bronze(feeds.SUBSCRIBER_FEED)),
                **{name: ("silver", df) for name, df in silver.items()},
                "gold_network_kpis": ("gold", kpis.network_kpis(silver["silver_network_performance"])),
                "gold_signal_quality": ("gold", kpis.signal_quality_kpis(silver["silver_signal_metrics"])),
                "gold_customer_experience": ("gold", kpis.customer_experience(silver["silver_customer"])),
                "gold_churn_analysis": ("gold", kpis.churn_cohorts(silver["silver_customer"])),
            }
        )
        rows = counts.collect()
    finally:
        for df in silver.values():
            df.unpersist()
    return spark.createDataFrame(rows, counts.schema)


# ------------------------------------------------------------------ layout

def _stored_silver_sessions(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    path = new_run_dir(spark, "silver_network_performance")
    write_table(Layers(spark, folder).silver_sessions(), path, ["event_date", "network_type"])
    return path, read_table(spark, path, schemas.SILVER_SESSIONS)


def compact_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored silver session table as few large files at a new path."""
    path, _ = _stored_silver_sessions(spark, folder)
    dest = new_run_dir(spark, "silver_network_performance_compacted")
    layout.compact(spark, path, dest, ["event_date", "network_type"])
    return read_table(spark, dest, schemas.SILVER_SESSIONS).select(
        "event_timestamp", "location", "device_model", "network_type", "event_date", "download_mbps", "latency_ms"
    )


def cluster_kpi_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clustered copies of the silver session table and three gold tables,
    each written to a new location with its partitioning kept."""
    layers = Layers(spark, folder)
    dest = f"{new_run_dir(spark, 'layout')}/clustered"
    # Each table is computed once and read from its files from then on; the
    # hourly KPIs are computed from the stored sessions.
    tables = {
        "silver_network_performance": layers.store_sessions(),
        "gold_network_kpis": stored(layers.network_kpis(), "gold_network_kpis"),
        "gold_signal_quality": stored(layers.signal_quality(), "gold_signal_quality"),
        "gold_customer_experience": stored(layers.customer_experience(), "gold_customer_experience"),
    }
    return refresh.cluster_tables(spark, tables, dest)


def column_stats(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Per-column statistics of the hourly network KPI table; also stores
    them in the catalog (``ANALYZE TABLE``).

    ``table`` names a catalog table to describe.  By default the KPI table is
    computed and stored as ``network_kpis_profile``, which leaves the tables
    of a refresh alone."""
    if table is None:
        df = Layers(spark, folder).network_kpis()
        path = new_run_dir(spark, "network_kpis_profile")
        write_table(df, path, ["event_date", "network_type"])
        table = register_table(spark, "network_kpis_profile", path)
        df = read_table(spark, path, df.schema)
    else:
        df = spark.table(table)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return layout.column_stats(df)


def file_inventory(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Files, bytes, rows and partitions of a stored table (by default a
    freshly written hourly network KPI table)."""
    if path is None:
        df = Layers(spark, folder).network_kpis()
        path = new_run_dir(spark, "gold_network_kpis")
        write_table(df, path, ["event_date", "network_type"])
    return layout.file_inventory(spark, path)


NPS_COMMENT = "Net promoter score from customer surveys"


def add_nps_column(spark: SparkSession, folder: str) -> DataFrame:
    """Add a nullable ``nps_score`` column to the silver session table, as
    ``clean_sessions`` stores it, without rewriting its files; later loads of
    the table keep the column.  Returns the table's keys with it."""
    clean_sessions(spark, folder)
    name = "netpulse.silver_network_performance"
    add_column(spark, name, "nps_score", "DOUBLE", NPS_COMMENT)
    return spark.table(name).select("event_timestamp", "location", "device_model", "nps_score")


# -------------------------------------------------------------------- star

def _calendar(spark: SparkSession) -> DataFrame:
    return star.calendar_dimension(spark)


def _cells(layers: Layers) -> DataFrame:
    return star.cell_dimension(layers.silver_sessions(), layers.silver_signal(), layers.raw(feeds.SITE_FEED))


def cell_dimension(spark, folder):
    """Network cells of the clean session and signal tables, with site data."""
    return _cells(Layers(spark, folder))


def device_dimension(spark, folder):
    """Distinct device models of the clean session table."""
    return star.device_dimension(Layers(spark, folder).silver_sessions())


def _write_fact(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(spark, name)
    write_table(df, path, ["event_date"])
    return read_table(spark, path, df.schema)


def network_fact(spark, folder):
    """Session fact table (stored, partitioned by event date)."""
    return _write_fact(spark, star.network_fact(Layers(spark, folder).silver_sessions()), "fact_network_performance")


def signal_fact(spark, folder):
    """Signal measurement fact table (stored, partitioned by event date)."""
    return _write_fact(spark, star.signal_fact(Layers(spark, folder).silver_signal()), "fact_signal_metrics")


def star_daily_latency(spark, folder, year: int = 2025):
    """Daily latency, download and sessions through the star schema."""
    layers = Layers(spark, folder)
    return star.star_daily_latency(
        star.network_fact(layers.silver_sessions()), _calendar(spark), _cells(layers), year, star.calendar_rows()
    )


def star_daily_signal(spark, folder, year: int = 2025):
    """Daily signal strength, score and poor share through the star schema."""
    layers = Layers(spark, folder)
    return star.star_daily_signal(
        star.signal_fact(layers.silver_signal()), _calendar(spark), _cells(layers), year, star.calendar_rows()
    )


def star_peak_hours(spark, folder):
    """Latency, download and drop rate by hour, weekday and peak flag through the star schema."""
    layers = Layers(spark, folder)
    return star.star_peak_hours(star.network_fact(layers.silver_sessions()), _calendar(spark), star.calendar_rows())


# ---------------------------------------------------------------- versions

DEFAULT_USAGE_AS_OF = dt.date(2025, 5, 31)


def _base_and_updates(spark: SparkSession, folder: str, with_multiple_lines: bool = False):
    """Version 0 (clean customers) and the update batches that can be applied:
    all but those that repeat a customer id, which are logged."""
    layers = Layers(spark, folder)
    bronze = layers.bronze(feeds.SUBSCRIBER_FEED)
    base = cleaning.clean_subscribers(bronze, layers.run.at, with_multiple_lines)
    return base, versions.without_bad_batches(layers.raw(feeds.UPDATES_FEED))


def subscriber_upsert(spark: SparkSession, folder: str, last_batch: int | None = None) -> DataFrame:
    """Apply update batches in order as new versions of the stored customer
    table; returns the table after the last applied batch.  A batch that
    repeats a customer id is rejected and logged; later ones still apply."""
    layers = Layers(spark, folder)
    table = versions.VersionedTable(spark, new_run_dir(spark, "silver_customer_versions"))
    table.create(layers.silver_customers())
    table.apply_batches(layers.raw(feeds.UPDATES_FEED), last_batch)
    return table.as_of()


#: Batches that each run of ``apply_new_subscriber_batches`` receives.
DELIVERIES = ("batch_no <= 15", "batch_no >= 11", "true")


def apply_new_subscriber_batches(spark: SparkSession, folder: str, deliveries: tuple[str, ...] = DELIVERIES) -> DataFrame:
    """Merge deliveries of update batches into the stored customer table, each
    continuing from the one before; what every received batch did."""
    layers = Layers(spark, folder)
    path, rows = new_run_dir(spark, "silver_customer_versions"), []
    versions.VersionedTable(spark, path).create(layers.silver_customers())
    for run_no, received in enumerate(deliveries, 1):
        delivered = versions.VersionedTable(spark, path).deliver(layers.raw(feeds.UPDATES_FEED).where(received))
        rows += [(run_no, *row) for row in delivered]
    return spark.createDataFrame(rows, "run_no int, batch_no int, status string, rows_updated bigint, rows_inserted bigint, row_count bigint")


def revenue_bridge(spark, folder):
    """Monthly revenue won and lost with each customer table version."""
    return versions.revenue_bridge(*_base_and_updates(spark, folder))


def subscribers_as_of(spark, folder, version: int | None = None, at: dt.datetime | None = None):
    """The customer table at a version or time (newest by default)."""
    base, updates = _base_and_updates(spark, folder)
    v = versions.resolve_version(versions.version_history(base, updates), version, at)
    return versions.state_at(base, updates, v)


DEFAULT_MOMENT = dt.datetime(2025, 5, 15, 4, tzinfo=dt.timezone.utc)


def subscribers_at_moment(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    """The customer table at a moment, with the version that the moment
    selects: the last one whose batch had arrived completely."""
    base, updates = _base_and_updates(spark, folder)
    history = versions.version_history(base, updates)
    v = versions.resolve_version(history, at=as_of)
    chosen = history.where(F.col("version") == v).select("version", "loaded_at")
    # One row, so every customer gets it.
    return versions.state_at(base, updates, v).withColumn("version", F.lit(v).cast("long")).join(
        F.broadcast(chosen), "version"
    ).select("version", "loaded_at", *schemas.SILVER_CUSTOMER.fieldNames())


def load_history(spark, folder, n: int = 10):
    """The customer table's newest versions."""
    base, updates = _base_and_updates(spark, folder)
    return versions.load_history(versions.version_history(base, updates), n)


def subscriber_version_diff(spark, folder, from_version: int = 0, to_version: int | None = None):
    """Customers inserted or changed between two versions."""
    base, updates = _base_and_updates(spark, folder)
    history = versions.version_history(base, updates)
    to_v = versions.resolve_version(history, to_version)
    from_v = versions.resolve_version(history, from_version)
    if from_v >= to_v:
        raise ValueError("from_version must be older than to_version")
    return versions.version_diff(versions.state_at(base, updates, from_v), versions.state_at(base, updates, to_v))


def customer_history_scd2(spark, folder):
    """Type-2 customer dimension over version 0 and every applied batch."""
    base, updates = _base_and_updates(spark, folder, with_multiple_lines=True)
    return versions.customer_history_scd2(base, updates)


def usage_fact(spark, folder, as_of: dt.date = DEFAULT_USAGE_AS_OF):
    """Customer usage fact for the period ending ``as_of``."""
    base, updates = _base_and_updates(spark, folder, with_multiple_lines=True)
    state = versions.state_at(base.drop("multiple_lines"), updates, versions.version_on(updates, as_of))
    return versions.usage_fact(state, versions.customer_history_scd2(base, updates), as_of)


def _history_and_usage(spark, folder, as_of: dt.date):
    """The customer dimension and the usage fact of the period ending ``as_of``.

    Clean customers and the dimension are stored, as each is used more than
    once: planned as one, a single task would sort them all at the same time."""
    base, updates = _base_and_updates(spark, folder, with_multiple_lines=True)
    base = stored(base, "customers")
    dim = stored(versions.customer_history_scd2(base, updates), "customer-history")
    state = versions.state_at(base.drop("multiple_lines"), updates, versions.version_on(updates, as_of))
    return dim, versions.usage_fact(state, dim, as_of)


def star_churn(spark, folder, as_of: dt.date = DEFAULT_USAGE_AS_OF):
    """Churn of current customers through the star schema."""
    dim, usage = _history_and_usage(spark, folder, as_of)
    return star.star_churn(usage, dim)


def orphan_keys(spark, folder, as_of: dt.date = DEFAULT_USAGE_AS_OF):
    """Fact foreign keys without a dimension row, per declared reference."""
    layers = Layers(spark, folder)
    # Facts and dimensions share the clean rows, which are computed once.
    sessions, signal = layers.store_sessions(), stored(layers.silver_signal(), "signal")
    cal, cells = _calendar(spark), star.cell_dimension(sessions, signal, layers.raw(feeds.SITE_FEED))
    devices = star.device_dimension(sessions)
    nf, sf = star.network_fact(sessions), star.signal_fact(signal)
    dim, uf = _history_and_usage(spark, folder, as_of)
    return star.orphan_keys(
        [
            ("fact_network_performance", nf, "time_key", cal, "time_key"),
            ("fact_network_performance", nf, "cell_key", cells, "cell_key"),
            ("fact_network_performance", nf, "device_key", devices, "device_key"),
            ("fact_signal_metrics", sf, "time_key", cal, "time_key"),
            ("fact_signal_metrics", sf, "cell_key", cells, "cell_key"),
            ("fact_customer_usage", uf, "time_key", cal, "time_key"),
            ("fact_customer_usage", uf, "customer_key", dim, "customer_key"),
        ]
    )


# --------------------------------------------------------------- streaming

def _event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The event feed, as one file or as a folder of part files."""
    path = f"{folder.rstrip('/')}/{feeds.EVENTS_FEED}.parquet"
    if is_folder(spark, path):
        return streams.read_stream_table(spark, path)
    return streams.read_stream_table(spark, folder, file_glob=f"{feeds.EVENTS_FEED}.parquet")


def _run(query) -> None:
    query.awaitTermination()


def stream_bronze_sessions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the session event stream to the bronze stream table (one
    bounded run over what has arrived); returns the table."""
    root = root or new_run_dir(spark, "stream")
    _run(streams.stream_bronze(_event_stream(spark, folder), f"{root}/bronze", f"{root}/_checkpoints/bronze", available_now=True))
    return read_table(spark, f"{root}/bronze", schemas.SESSION_EVENTS)


def stream_silver_sessions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bronze, then the silver stream table; returns the silver table."""
    root = root or new_run_dir(spark, "stream")
    stream_bronze_sessions(spark, folder, root)
    bronze = streams.read_stream_table(spark, f"{root}/bronze")
    _run(streams.stream_silver(bronze, f"{root}/silver", f"{root}/_checkpoints/silver", available_now=True))
    return read_table(spark, f"{root}/silver", streams.SILVER_EVENTS)


def stream_hourly_kpis(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bronze, silver, then hourly window KPIs; once the input is exhausted
    the windows still open are closed, so the table holds every window once."""
    root = root or new_run_dir(spark, "stream")
    stream_silver_sessions(spark, folder, root)
    silver = streams.read_stream_table(spark, f"{root}/silver", streams.SILVER_EVENTS)
    _run(streams.stream_hourly_kpis(silver, f"{root}/gold", f"{root}/_checkpoints/gold", available_now=True))
    streams.close_windows(spark, f"{root}/gold")
    return streams.read_hourly_kpis(spark, f"{root}/gold")


def live_stream_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the three stream hops together on their triggers until the landed
    events are stored, stop them, let every hop catch up from its checkpoint
    and count the three tables per event date."""
    layers = live.LiveLayers(spark, _event_stream(spark, folder), root or new_run_dir(spark, "live"))
    layers.start()
    layers.queries[0].processAllAvailable()
    layers.request_stop()
    layers.run_until_stopped()
    layers.catch_up()
    return layers.rows_per_date()


# ------------------------------------------------------------ more reports

def region_kpis(spark, folder):
    """Daily session KPIs per region (from the site registry) and network family."""
    layers = Layers(spark, folder)
    return insights.region_kpis(layers.silver_sessions(), layers.raw(feeds.SITE_FEED))


def late_arrivals(spark, folder):
    """Landing delay, re-sent and unparsable rows per landing day of the session feed."""
    return insights.late_arrivals(Layers(spark, folder).raw(feeds.SESSION_FEED))
