"""Business-question reports over the clean (silver) tables.

These answer the questions the KPI documentation raises - poor signal
against drops, the evening peak, 5G against 4G/LTE and critical churn
cohorts - with session- or customer-weighted figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import features as fx
from ..numeric import MEASURE_DECIMAL, count_true, decimal_round, mean_r, pct_r


def signal_vs_drops(signal: DataFrame, sessions: DataFrame, poor_share: float = 30.0) -> DataFrame:
    """Poor-signal share against drop rate per location and network family.

    Both sides are aggregated before the join, so the join sees one row per
    (location, family) on each side however hot a site is.  NULL keys never
    match.
    """
    sig = signal.groupBy(F.col("locality").alias("location"), F.col("network_type_clean").alias("network_family")).agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_if(F.col("signal_category") == "Poor").alias("_poor"),
    )
    ses = sessions.groupBy("location", fx.network_family("network_type").alias("network_family")).agg(
        F.count(F.lit(1)).alias("sessions"), count_true("dropped_connection").alias("_drops")
    )
    joined = sig.join(ses, ["location", "network_family"], "inner")
    return joined.select(
        "location",
        "network_family",
        "measurements",
        pct_r("_poor", "measurements").alias("poor_signal_pct"),
        "sessions",
        pct_r("_drops", "sessions").alias("drop_rate_pct"),
        (F.col("_poor") * 100 > F.col("measurements") * F.lit(poor_share)).alias("high_poor_signal"),
    )


def latency_spikes(sessions: DataFrame, baseline_hours: int = 168, least_hours: int = 12, deviations: int = 3) -> DataFrame:
    """Hours when a location's latency stands far above its own recent level,
    with the share of highly congested sessions then and before.

    Each (location, network type) is a series of hourly means.  An hour is a
    spike when it exceeds the mean of the series' hours in the
    ``baseline_hours`` before it by more than ``deviations`` sample standard
    deviations; fewer than ``least_hours`` such hours give no baseline.
    Sessions are aggregated per hour first, so a series has at most one row an
    hour however busy the site is.
    """
    hour = F.floor(F.unix_seconds("event_timestamp") / 3600).alias("_hour")
    hourly = sessions.where("latency_ms is not null and not isnan(latency_ms)").groupBy("location", "network_type", hour).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("latency_ms").cast(MEASURE_DECIMAL)).alias("_latency"),
        F.count_if(F.col("congestion_level") == "High").alias("_high"),
    )
    before = Window.partitionBy("location", "network_type").orderBy("_hour").rangeBetween(-baseline_hours, -1)
    compared = hourly.withColumns(
        {
            "_hours": F.count(F.lit(1)).over(before),
            "_level": F.avg("_latency").over(before),
            "_spread": F.stddev_samp("_latency").over(before),
            "_sessions_before": F.sum("sessions").over(before),
            "_high_before": F.sum("_high").over(before),
        }
    )
    far_above = (F.col("_latency") - F.col("_level")).cast("double") > deviations * F.col("_spread")
    return compared.where((F.col("_hours") >= least_hours) & far_above).select(
        "location",
        "network_type",
        F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"),
        "sessions",
        decimal_round(F.col("_latency")).alias("avg_latency_ms"),
        decimal_round(F.col("_level")).alias("baseline_latency_ms"),
        pct_r("_high", "sessions").alias("high_congestion_pct"),
        pct_r("_high_before", "_sessions_before").alias("baseline_high_congestion_pct"),
    )


def daypart_performance(sessions: DataFrame) -> DataFrame:
    """Latency, drop rate and quality index by part of day."""
    return (
        sessions.groupBy(fx.daypart("event_hour").alias("daypart"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            mean_r("latency_ms").alias("avg_latency_ms"),
            count_true("dropped_connection").alias("_drops"),
            mean_r("network_quality_index").alias("avg_network_quality_index"),
        )
        .filter(F.col("daypart").isNotNull())
        .select(
            "daypart",
            "sessions",
            "avg_latency_ms",
            pct_r("_drops", "sessions").alias("drop_rate_pct"),
            "avg_network_quality_index",
        )
    )


def generation_comparison(sessions: DataFrame) -> DataFrame:
    """5G against 4G/LTE sessions: download, latency, drops and quality."""
    fam = fx.network_family("network_type")
    return (
        sessions.withColumn("network_family", fam)
        .filter(F.col("network_family").isin("5G", "4G/LTE"))
        .groupBy("network_family")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            mean_r("download_mbps").alias("avg_download_mbps"),
            mean_r("latency_ms").alias("avg_latency_ms"),
            count_true("dropped_connection").alias("_drops"),
            mean_r("network_quality_index").alias("avg_network_quality_index"),
        )
        .select(
            "network_family",
            "sessions",
            "avg_download_mbps",
            "avg_latency_ms",
            pct_r("_drops", "sessions").alias("drop_rate_pct"),
            "avg_network_quality_index",
        )
    )


def critical_cohorts(customers: DataFrame) -> DataFrame:
    """Churn by payment method and tech support, with a risk tier."""
    agg = customers.groupBy("payment_method", "tech_support").agg(
        F.count(F.lit(1)).alias("customers"),
        count_true("churn").alias("churned"),
        mean_r("monthly_charges").alias("avg_monthly_charges"),
    )
    rated = agg.select(
        "payment_method",
        "tech_support",
        "customers",
        "churned",
        pct_r("churned", "customers").alias("churn_rate_pct"),
        "avg_monthly_charges",
    )
    return rated.withColumn("churn_risk_tier", fx.churn_risk_tier("churn_rate_pct"))


# Sites up to this many rows are broadcast to the session tasks.
SITE_BROADCAST_MAX_ROWS = 1_000_000


def region_kpis(sessions: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily session KPIs per region and network family.

    Sessions are matched to the site registry on the exact location text;
    sessions at sites the registry does not know fall in region NULL.  The
    registry is broadcast only after its row count is checked, else it is
    joined with a shuffle.
    """
    registry = sites.select("location", "region").dropDuplicates(["location"])
    n_sites = registry.count()
    registry = F.broadcast(registry) if n_sites <= SITE_BROADCAST_MAX_ROWS else registry
    fam = fx.network_family("network_type")
    joined = sessions.join(registry, "location", "left")
    agg = joined.groupBy("event_date", "region", fam.alias("network_family")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("location").alias("locations"),
        mean_r("latency_ms").alias("avg_latency_ms"),
        mean_r("download_mbps").alias("avg_download_mbps"),
        count_true("dropped_connection").alias("_drops"),
    )
    return agg.select(
        "event_date",
        "region",
        "network_family",
        "sessions",
        "locations",
        "avg_latency_ms",
        "avg_download_mbps",
        pct_r("_drops", "sessions").alias("drop_rate_pct"),
    )


def late_arrivals(raw_sessions: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Landing delay per collector file day: rows landed, rows whose landing
    file came more than ``late_after_hours`` after the event, rows in re-sent
    files and rows whose event time does not parse."""
    ts = fx.parse_event_time("record_time")
    delay = F.unix_micros("file_time") - F.unix_micros(ts)
    late = ts.isNotNull() & (delay > F.lit(late_after_hours * 3_600_000_000))
    resent = F.col("source_file").endswith("_resend.csv")
    agg = raw_sessions.groupBy(fx.utc_date("file_time").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("source_file").alias("files"),
        F.count_if(late).alias("late_rows"),
        F.count_if(resent).alias("resent_rows"),
        F.count_if(ts.isNull()).alias("unparsed_rows"),
    )
    return agg.select(
        "landing_date",
        "rows_landed",
        "files",
        "late_rows",
        pct_r("late_rows", "rows_landed").alias("late_pct"),
        "resent_rows",
        "unparsed_rows",
    )
