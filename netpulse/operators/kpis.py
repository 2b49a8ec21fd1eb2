"""Gold KPI tables and session-level KPI reports.

Tables are ``groupBy().agg()`` passes: Spark pre-aggregates on the map side, so
a hot grouping key (one site can carry a tenth of all sessions) is shuffled as
one partial row per task.  Exact percentiles of large groups use Spark's
discrete percentile aggregate, whose buffer holds one count per distinct
value, not one entry per row; those of the many small groups of the hourly
table are read from sorted rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import features as fx
from ..numeric import count_true, mean_r, pct_r, round_half_up, sum_r

NETWORK_KPI_KEYS = ["event_date", "event_hour", "location", "network_type", "carrier"]
SIGNAL_KPI_KEYS = ["event_date", "event_hour", "locality", "network_type_clean"]
EXPERIENCE_KEYS = ["contract_type", "internet_service", "tenure_segment", "revenue_segment", "gender"]
COHORT_KEYS = ["contract_type", "internet_service", "payment_method", "tenure_segment"]


def percentile_exact(col: str, p: float) -> Column:
    """Smallest observed value with at least ``p`` of the non-NULL values at or
    below it (no interpolation; NaN ranks above every number)."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def with_places(rows: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Add each row's place in its group by ``col``, NULLs last, and how many
    non-NULL values the group has, for ``percentile_of_places``."""
    group = Window.partitionBy(*keys).orderBy(F.col(col).asc_nulls_last())
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumns({"_place": F.row_number().over(group), "_values": F.count(col).over(whole)})


def percentile_of_places(col: str, percent: int) -> Column:
    """Aggregate: what ``percentile_exact`` gives, for many small groups.

    Spark's percentile aggregate keeps and serialises a map per group, which
    costs far more than sorting when groups hold a few rows each.
    """
    return F.min(F.when(F.col("_place") * 100 >= F.col("_values") * percent, F.col(col)))


def percentile_approx(col: str, p: float, accuracy: int = 10_000) -> Column:
    """Observed value within ``1 / accuracy`` of the exact rank."""
    return F.percentile_approx(F.col(col), F.lit(p), F.lit(accuracy))


def _r2(c: Column) -> Column:
    """Round an already aggregated double half up to 2 places."""
    return round_half_up(c, 2)


def with_distinct_count(agg: DataFrame, rows: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Attach the exact count of distinct non-NULL ``col`` values per group.

    Counted in its own aggregate (distinct (group, value) pairs, then a
    count) and joined back null-safely on the group keys, instead of inside
    the main aggregate: there, Spark would key every other aggregate buffer -
    the percentile maps included - by (group, value) as well.
    """
    counts = rows.select(*keys, col).distinct().groupBy(*keys).agg(F.count(col).alias(name))
    renamed = counts.select(*[F.col(k).alias(f"_dk_{k}") for k in keys], name)
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_dk_{k}"))
    return agg.join(renamed, on, "left").drop(*[f"_dk_{k}" for k in keys])


def network_kpis(sessions: DataFrame, gold_at: dt.datetime | None = None, devices: bool = True) -> DataFrame:
    """Hourly network KPI table from clean sessions, one row per
    (date, hour, location, network type, carrier).  Without ``devices`` the
    distinct device count, which costs a sort of its own, is left out.

    An hour at one site has few sessions, so its rows are shuffled once as they
    are: an aggregate's partial buffers would take several times their size.
    """
    ranked = with_places(sessions, NETWORK_KPI_KEYS, "latency_ms")
    if devices:
        by_device = Window.partitionBy(*NETWORK_KPI_KEYS).orderBy(F.col("device_model").asc_nulls_last())
        ranked = ranked.withColumn("_device", F.when(F.col("device_model").isNotNull(), F.dense_rank().over(by_device)))
    agg = ranked.groupBy(*NETWORK_KPI_KEYS).agg(
        mean_r("download_mbps").alias("avg_download_mbps"),
        mean_r("upload_mbps").alias("avg_upload_mbps"),
        F.max("download_mbps").alias("_max_down"),
        F.min("download_mbps").alias("_min_down"),
        F.stddev_samp("download_mbps").alias("_std_down"),
        mean_r("latency_ms").alias("avg_latency_ms"),
        percentile_of_places("latency_ms", 50).alias("_p50"),
        percentile_of_places("latency_ms", 95).alias("_p95"),
        percentile_of_places("latency_ms", 99).alias("_p99"),
        mean_r("jitter_ms").alias("avg_jitter_ms"),
        F.count(F.lit(1)).alias("total_sessions"),
        count_true("dropped_connection").alias("dropped_connections"),
        mean_r("data_usage_mb").alias("avg_data_usage_mb"),
        sum_r("data_usage_mb").alias("total_data_usage_mb"),
        mean_r("network_quality_index").alias("avg_network_quality_index"),
        mean_r("video_quality_score").alias("avg_video_quality_score"),
        count_true("vonr_enabled_bool").alias("_vonr"),
        *([F.coalesce(F.max("_device"), F.lit(0)).cast("long").alias("unique_devices")] if devices else []),
    )
    out = agg.select(
        *NETWORK_KPI_KEYS,
        "avg_download_mbps",
        "avg_upload_mbps",
        _r2(F.col("_max_down")).alias("max_download_mbps"),
        _r2(F.col("_min_down")).alias("min_download_mbps"),
        _r2(F.col("_std_down")).alias("stddev_download_mbps"),
        "avg_latency_ms",
        _r2(F.col("_p50")).alias("p50_latency_ms"),
        _r2(F.col("_p95")).alias("p95_latency_ms"),
        _r2(F.col("_p99")).alias("p99_latency_ms"),
        "avg_jitter_ms",
        "total_sessions",
        "dropped_connections",
        pct_r("dropped_connections", "total_sessions").alias("dropped_connection_rate_pct"),
        "avg_data_usage_mb",
        "total_data_usage_mb",
        "avg_network_quality_index",
        "avg_video_quality_score",
        pct_r("_vonr", "total_sessions").alias("vonr_penetration_pct"),
        *(["unique_devices"] if devices else []),
    )
    out = out.withColumn(
        "network_health_score",
        fx.network_health_score(
            "avg_latency_ms", "avg_download_mbps", "dropped_connection_rate_pct", "avg_network_quality_index"
        ),
    )
    return out.withColumn("_gold_timestamp", F.lit(gold_at).cast("timestamp"))


def signal_quality_kpis(signal: DataFrame, gold_at: dt.datetime | None = None) -> DataFrame:
    """Hourly signal-quality table from clean signal rows, one row per
    (date, hour, locality, network family)."""
    cat = F.col("signal_category")
    agg = signal.groupBy(*SIGNAL_KPI_KEYS).agg(
        mean_r("signal_strength_dbm").alias("avg_signal_strength_dbm"),
        F.max("signal_strength_dbm").alias("_max"),
        F.min("signal_strength_dbm").alias("_min"),
        mean_r("signal_quality_pct").alias("avg_signal_quality_pct"),
        mean_r("throughput_mbps").alias("avg_throughput_mbps"),
        mean_r("latency_ms").alias("avg_latency_ms"),
        mean_r("signal_score").alias("avg_signal_score"),
        F.count(F.lit(1)).alias("measurement_count"),
        F.count_if(cat == "Excellent").alias("_exc"),
        F.count_if(cat == "Good").alias("_good"),
        F.count_if(cat == "Fair").alias("_fair"),
        F.count_if(cat == "Poor").alias("_poor"),
        mean_r("bb60c_dbm").alias("avg_bb60c_dbm"),
        mean_r("srsran_dbm").alias("avg_srsran_dbm"),
        mean_r("bladerfxa9_dbm").alias("avg_bladerfxa9_dbm"),
    )
    return agg.select(
        *SIGNAL_KPI_KEYS,
        "avg_signal_strength_dbm",
        _r2(F.col("_max")).alias("max_signal_strength_dbm"),
        _r2(F.col("_min")).alias("min_signal_strength_dbm"),
        "avg_signal_quality_pct",
        "avg_throughput_mbps",
        "avg_latency_ms",
        "avg_signal_score",
        "measurement_count",
        pct_r("_exc", "measurement_count").alias("pct_excellent_signal"),
        pct_r("_good", "measurement_count").alias("pct_good_signal"),
        pct_r("_fair", "measurement_count").alias("pct_fair_signal"),
        pct_r("_poor", "measurement_count").alias("pct_poor_signal"),
        "avg_bb60c_dbm",
        "avg_srsran_dbm",
        "avg_bladerfxa9_dbm",
        F.lit(gold_at).cast("timestamp").alias("_gold_timestamp"),
    )


def customer_experience(customers: DataFrame, gold_at: dt.datetime | None = None) -> DataFrame:
    """Customer segment table by contract, internet service, tenure segment,
    revenue segment and gender."""
    agg = customers.groupBy(*EXPERIENCE_KEYS).agg(
        F.count(F.lit(1)).alias("customer_count"),
        mean_r("monthly_charges").alias("avg_monthly_charges"),
        sum_r("monthly_charges").alias("total_monthly_revenue"),
        mean_r("total_charges").alias("avg_total_charges"),
        mean_r("clv").alias("avg_clv"),
        sum_r("clv").alias("total_clv"),
        count_true("churn").alias("churned_customers"),
        mean_r("tenure_months").alias("avg_tenure_months"),
        count_true("streaming_tv").alias("_tv"),
        count_true("tech_support").alias("_support"),
        mean_r("churn_risk_score").alias("avg_churn_risk_score"),
    )
    churned, n = F.col("churned_customers").cast("long"), F.col("customer_count").cast("long")
    return agg.select(
        *EXPERIENCE_KEYS,
        "customer_count",
        "avg_monthly_charges",
        "total_monthly_revenue",
        "avg_total_charges",
        "avg_clv",
        "total_clv",
        "churned_customers",
        pct_r(churned, n).alias("churn_rate_pct"),
        # 100 minus the unrounded churn rate is the unrounded retention rate.
        pct_r(n - churned, n).alias("retention_rate_pct"),
        "avg_tenure_months",
        pct_r("_tv", n).alias("pct_streaming_tv"),
        pct_r("_support", n).alias("pct_tech_support"),
        "avg_churn_risk_score",
        F.lit(gold_at).cast("timestamp").alias("_gold_timestamp"),
    )


def churn_cohorts(customers: DataFrame, gold_at: dt.datetime | None = None) -> DataFrame:
    """Churn cohort table by contract, internet service, payment method and
    tenure segment, with churn rate and risk tier."""
    agg = customers.groupBy(*COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_true("churn").alias("churned"),
        mean_r("monthly_charges").alias("avg_monthly_charges"),
        mean_r("tenure_months").alias("avg_tenure_months"),
        mean_r("clv").alias("avg_clv"),
        mean_r("churn_risk_score").alias("avg_risk_score"),
        count_true("senior_citizen").alias("senior_count"),
        count_true("partner").alias("with_partner_count"),
        count_true("paperless_billing").alias("paperless_count"),
    )
    out = agg.select(
        *COHORT_KEYS,
        "total_customers",
        "churned",
        "avg_monthly_charges",
        "avg_tenure_months",
        "avg_clv",
        pct_r("churned", "total_customers").alias("churn_rate_pct"),
        "avg_risk_score",
        "senior_count",
        "with_partner_count",
        "paperless_count",
    )
    return out.select(
        "*",
        fx.churn_risk_tier("churn_rate_pct").alias("churn_risk_tier"),
        F.lit(gold_at).cast("timestamp").alias("_gold_timestamp"),
    )


def latency_percentiles(sessions: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """p50, p95 and p99 latency per (location, network type) over all sessions.

    Exact mode returns observed values by the discrete definition; approximate
    mode uses Spark's quantile sketch, whose rank error is ``1 / accuracy`` of
    the group size and whose memory is fixed per group.
    """
    pick = percentile_exact if exact else (lambda c, p: percentile_approx(c, p, accuracy))
    return sessions.groupBy("location", "network_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        pick("latency_ms", 0.5).alias("p50_latency_ms"),
        pick("latency_ms", 0.95).alias("p95_latency_ms"),
        pick("latency_ms", 0.99).alias("p99_latency_ms"),
    )


def period_network_kpis(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Session-weighted network KPIs per day or calendar month, location,
    network type and carrier."""
    if grain == "day":
        start = F.col("event_date")
    elif grain == "month":
        start = F.trunc(F.col("event_date"), "month")
    else:
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    keys = ["period_start", "location", "network_type", "carrier"]
    agg = sessions.withColumn("period_start", start).groupBy(*keys).agg(
        mean_r("download_mbps").alias("avg_download_mbps"),
        mean_r("upload_mbps").alias("avg_upload_mbps"),
        mean_r("latency_ms").alias("avg_latency_ms"),
        mean_r("jitter_ms").alias("avg_jitter_ms"),
        F.count(F.lit(1)).alias("total_sessions"),
        count_true("dropped_connection").alias("dropped_connections"),
        sum_r("data_usage_mb").alias("total_data_usage_mb"),
        mean_r("network_quality_index").alias("avg_network_quality_index"),
        count_true("vonr_enabled_bool").alias("_vonr"),
    )
    agg = with_distinct_count(agg, sessions.withColumn("period_start", start), keys, "device_model", "unique_devices")
    return agg.select(
        *keys,
        "avg_download_mbps",
        "avg_upload_mbps",
        "avg_latency_ms",
        "avg_jitter_ms",
        "total_sessions",
        "dropped_connections",
        pct_r("dropped_connections", "total_sessions").alias("dropped_connection_rate_pct"),
        "total_data_usage_mb",
        "avg_network_quality_index",
        pct_r("_vonr", "total_sessions").alias("vonr_penetration_pct"),
        "unique_devices",
    )


def hourly_device_reach(sessions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct device models per (date, hour, location).

    HyperLogLog++ keeps a fixed-size sketch per group (4,096 registers at
    2% relative standard error, so 95% of estimates fall well within 5%), and
    the hot site costs no more memory than any other.
    """
    return sessions.groupBy("event_date", "event_hour", "location").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("device_model", rsd).alias("approx_devices"),
    )


# ------------------------------------------------- reusable aggregate pieces

def measure_summary(df: DataFrame, keys: list[str], col: str, places: int = 2) -> DataFrame:
    """Mean, max, min, sum and sample standard deviation (NULL for one row)
    of a measure per group, rounded half up."""
    return df.groupBy(*keys).agg(
        mean_r(col, places).alias(f"avg_{col}"),
        round_half_up(F.max(col), places).alias(f"max_{col}"),
        round_half_up(F.min(col), places).alias(f"min_{col}"),
        sum_r(col, places).alias(f"sum_{col}"),
        round_half_up(F.stddev_samp(col), places).alias(f"stddev_{col}"),
    )


def conditional_rate(df: DataFrame, keys: list[str], predicate: Column, name: str) -> DataFrame:
    """Rows meeting a predicate and their share of the group's rows, in
    percent; a NULL predicate counts in the denominator only."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count_if(predicate.eqNullSafe(True)).alias(name))
    return agg.select(*keys, name, pct_r(name, "_n").alias(f"{name}_pct"))


def category_shares(df: DataFrame, keys: list[str], col: str, labels: list[str]) -> DataFrame:
    """One percentage column per label: the share of the group's rows whose
    ``col`` equals it."""
    counts = [F.count_if(F.col(col) == label).alias(f"_c{i}") for i, label in enumerate(labels)]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *counts)
    return agg.select(
        *keys,
        *[pct_r(f"_c{i}", "_n").alias(f"pct_{label.lower().replace(' ', '_')}") for i, label in enumerate(labels)],
    )


def distinct_count(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Exact number of distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(f"distinct_{col}"))
