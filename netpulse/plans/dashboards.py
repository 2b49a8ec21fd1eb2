"""Dashboard queries over the gold tables.

Each reads one gold table.  Unless a report says it is weighted, its means
are means of gold rows - every hourly or segment row weighs the same - and
are rounded half up from the exact mean.  "Recent" means ``event_date >=
as_of - 30 days`` with no upper bound.  Top-k reports sort on a total
order, so ties resolve the same way on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import features as fx
from ..numeric import as_decimal, decimal_round, mean_exact, mean_r, pct_r

DEFAULT_AS_OF = dt.date(2025, 5, 31)


def _date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def recent(gold: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Rows dated ``as_of - days`` or later (no upper bound)."""
    return gold.filter(F.col("event_date") >= F.date_sub(_date(as_of), days))


# --------------------------------------------------------- network reports

def latency_timeline(kpis: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recent hourly rows with a ``yyyy-MM-dd HH:00`` label and latency figures."""
    label = F.concat(
        F.date_format("event_date", "yyyy-MM-dd"), F.lit(" "), F.lpad(F.col("event_hour").cast("string"), 2, "0"), F.lit(":00")
    )
    return recent(kpis, as_of).select(
        "event_date",
        "event_hour",
        label.alias("datetime_label"),
        "location",
        "network_type",
        "avg_latency_ms",
        "p95_latency_ms",
        "p99_latency_ms",
    ).orderBy("event_date", "event_hour", "location")


def throughput_trend(kpis: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Daily download, upload, peak and data volume per network type."""
    return (
        recent(kpis, as_of)
        .groupBy("event_date", "network_type")
        .agg(
            mean_r("avg_download_mbps").alias("avg_download_mbps"),
            mean_r("avg_upload_mbps").alias("avg_upload_mbps"),
            F.max("max_download_mbps").alias("peak_download_mbps"),
            mean_r("total_data_usage_mb").alias("avg_total_data_mb"),
        )
        .orderBy("event_date", "network_type")
    )


def drop_rate_by_location(kpis: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recent drop rate per location, network type and carrier, worst first."""
    return (
        recent(kpis, as_of)
        .groupBy("location", "network_type", "carrier")
        .agg(
            mean_r("dropped_connection_rate_pct").alias("avg_drop_rate_pct"),
            F.sum("dropped_connections").alias("total_drops"),
            F.sum("total_sessions").alias("total_sessions"),
            mean_r("avg_jitter_ms").alias("avg_jitter_ms"),
        )
        .orderBy(F.desc_nulls_last("avg_drop_rate_pct"), "location", "network_type", "carrier")
    )


def health_ranking(kpis: DataFrame, k: int = 20) -> DataFrame:
    """The k healthiest (location, network type, carrier) groups over all dates.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its k best rows, so no full sort or single-partition shuffle.
    """
    keys = ["location", "network_type", "carrier"]
    return (
        kpis.groupBy(*keys)
        .agg(
            mean_r("network_health_score").alias("avg_health_score"),
            mean_r("avg_network_quality_index").alias("avg_nqi"),
            mean_r("avg_download_mbps").alias("avg_download"),
            mean_r("avg_latency_ms").alias("avg_latency"),
            mean_r("dropped_connection_rate_pct").alias("avg_drop_rate"),
        )
        .orderBy(F.desc_nulls_last("avg_health_score"), *[F.asc_nulls_first(k_) for k_ in keys])
        .limit(k)
    )


def hourly_heatmap(kpis: DataFrame) -> DataFrame:
    """Performance by hour of day over all dates."""
    return (
        kpis.groupBy(F.col("event_hour").alias("hour_of_day"))
        .agg(
            mean_r("avg_latency_ms").alias("avg_latency_ms"),
            mean_r("avg_download_mbps").alias("avg_download_mbps"),
            mean_r("dropped_connection_rate_pct").alias("avg_drop_rate"),
            F.sum("total_sessions").alias("total_sessions"),
            mean_r("avg_network_quality_index").alias("avg_nqi"),
        )
        .orderBy("hour_of_day")
    )


def carrier_comparison(kpis: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recent carrier and network type comparison, fastest first."""
    return (
        recent(kpis, as_of)
        .groupBy("carrier", "network_type")
        .agg(
            mean_r("avg_download_mbps").alias("avg_download_mbps"),
            mean_r("avg_latency_ms").alias("avg_latency_ms"),
            mean_r("dropped_connection_rate_pct").alias("avg_drop_rate_pct"),
            mean_r("vonr_penetration_pct").alias("vonr_penetration_pct"),
            mean_r("avg_video_quality_score").alias("avg_video_quality"),
            F.sum("total_sessions").alias("total_sessions"),
        )
        .orderBy(F.desc_nulls_last("avg_download_mbps"), "carrier", "network_type")
    )


def vonr_adoption(kpis: DataFrame) -> DataFrame:
    """Daily VoNR share of the ``5G`` and ``5G NSA`` types (exact text)."""
    return (
        kpis.filter(F.col("network_type").isin("5G", "5G NSA"))
        .groupBy("event_date", "network_type")
        .agg(
            mean_r("vonr_penetration_pct").alias("vonr_penetration_pct"),
            F.sum("total_sessions").alias("total_sessions"),
        )
        .orderBy("event_date", "network_type")
    )


def network_summary(kpis: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One-row recent fleet summary."""
    return recent(kpis, as_of).agg(
        mean_r("avg_download_mbps", 1).alias("fleet_avg_download_mbps"),
        mean_r("avg_latency_ms", 1).alias("fleet_avg_latency_ms"),
        mean_r("dropped_connection_rate_pct").alias("fleet_drop_rate_pct"),
        mean_r("avg_network_quality_index").alias("fleet_avg_nqi"),
        F.sum("total_sessions").alias("total_sessions"),
        F.count_distinct("location").alias("locations_monitored"),
        F.count_distinct("carrier").alias("carriers_tracked"),
    )


def network_headline(kpis: DataFrame) -> DataFrame:
    """One-row headline of the network KPI table."""
    return kpis.agg(
        mean_r("avg_download_mbps", 1).alias("overall_avg_download_mbps"),
        mean_r("avg_latency_ms", 1).alias("overall_avg_latency_ms"),
        mean_r("dropped_connection_rate_pct").alias("avg_dropped_conn_pct"),
        mean_r("avg_network_quality_index").alias("avg_nqi"),
    )


def latency_by_location(
    kpis: DataFrame, event_date: dt.date | str | None = None, network_type: str | None = None
) -> DataFrame:
    """Unrounded mean hourly latency per location, optionally for one date
    and network type (filters on partition columns prune whole folders)."""
    rows = kpis
    if event_date is not None:
        rows = rows.filter(F.col("event_date") == _date(event_date))
    if network_type is not None:
        rows = rows.filter(F.col("network_type") == F.lit(network_type))
    return rows.groupBy("location").agg(
        mean_exact("avg_latency_ms").alias("avg_latency"), F.count(F.lit(1)).alias("hour_rows")
    )


# ---------------------------------------------------------- signal reports

def signal_vs_throughput(sq: DataFrame) -> DataFrame:
    """Each hourly signal row's strength, throughput and latency, strongest first."""
    return sq.select(
        F.col("locality").alias("location"),
        F.col("network_type_clean").alias("network_type"),
        F.col("avg_signal_strength_dbm").alias("signal_strength_dbm"),
        F.col("avg_throughput_mbps").alias("throughput_mbps"),
        "avg_latency_ms",
        "measurement_count",
        fx.signal_category("avg_signal_strength_dbm").alias("signal_category"),
    ).orderBy(F.desc("signal_strength_dbm"))


def signal_distribution(sq: DataFrame) -> DataFrame:
    """Each hourly signal row's category shares, best score first."""
    return sq.select(
        F.col("locality").alias("location"),
        F.col("network_type_clean").alias("network_type"),
        "pct_excellent_signal",
        "pct_good_signal",
        "pct_fair_signal",
        "pct_poor_signal",
        "avg_signal_score",
        "measurement_count",
    ).orderBy(F.desc("avg_signal_score"))


def signal_trend(sq: DataFrame) -> DataFrame:
    """Daily strength, score and good-or-better share per network family."""
    acceptable = as_decimal("pct_excellent_signal") + as_decimal("pct_good_signal")
    return (
        sq.groupBy("event_date", F.col("network_type_clean").alias("network_type"))
        .agg(
            mean_r("avg_signal_strength_dbm").alias("avg_signal_dbm"),
            mean_r("avg_signal_score").alias("avg_signal_score"),
            decimal_round(F.avg(acceptable), 2).alias("pct_acceptable_signal"),
            F.sum("measurement_count").alias("total_measurements"),
        )
        .orderBy("event_date", "network_type")
    )


def throughput_by_signal_band(sq: DataFrame) -> DataFrame:
    """Throughput and latency by signal band of the hourly signal rows."""
    band = fx.signal_category("avg_signal_strength_dbm", fx.SIGNAL_BAND_LABELS)
    return (
        sq.groupBy(band.alias("signal_category"))
        .agg(
            mean_r("avg_throughput_mbps").alias("avg_throughput_mbps"),
            mean_r("avg_latency_ms").alias("avg_latency_ms"),
            F.count(F.lit(1)).alias("location_count"),
            F.sum("measurement_count").alias("total_samples"),
        )
        .orderBy(F.desc("avg_throughput_mbps"))
    )


def instrument_comparison(sq: DataFrame) -> DataFrame:
    """Rows where BB60C and srsRAN both recorded, largest disagreement first."""
    both = (
        F.col("avg_bb60c_dbm").isNotNull()
        & F.col("avg_srsran_dbm").isNotNull()
        & (F.col("avg_bb60c_dbm") != 0)
        & (F.col("avg_srsran_dbm") != 0)
    )
    return sq.filter(both).select(
        F.col("locality").alias("location"),
        F.col("network_type_clean").alias("network_type"),
        F.col("avg_signal_strength_dbm").alias("composite_signal"),
        "avg_bb60c_dbm",
        "avg_srsran_dbm",
        "avg_bladerfxa9_dbm",
        F.abs(F.col("avg_bb60c_dbm") - F.col("avg_srsran_dbm")).alias("delta_bb60c_srsran"),
    ).orderBy(F.desc("delta_bb60c_srsran"))


def signal_summary(sq: DataFrame) -> DataFrame:
    """One-row fleet signal summary."""
    acceptable = as_decimal("pct_excellent_signal") + as_decimal("pct_good_signal")
    return sq.agg(
        mean_r("avg_signal_strength_dbm", 1).alias("fleet_avg_signal_dbm"),
        mean_r("avg_signal_score", 1).alias("fleet_avg_signal_score"),
        decimal_round(F.avg(acceptable), 1).alias("pct_good_or_better"),
        mean_r("pct_poor_signal").alias("pct_poor_signal"),
        F.sum("measurement_count").alias("total_measurements"),
        F.count_distinct("locality").alias("unique_locations"),
    )


# -------------------------------------------------------- customer reports

def churn_by_contract(cx: DataFrame) -> DataFrame:
    """Churn and retention by contract type, highest churn first."""
    return (
        cx.groupBy("contract_type")
        .agg(
            F.sum("customer_count").alias("total_customers"),
            F.sum("churned_customers").alias("churned"),
            mean_r("churn_rate_pct").alias("churn_rate_pct"),
            mean_r("retention_rate_pct").alias("retention_rate_pct"),
            mean_r("avg_monthly_charges").alias("arpu"),
            mean_r("avg_clv").alias("avg_clv"),
        )
        .orderBy(F.desc("churn_rate_pct"))
    )


def churn_by_revenue_band(cx: DataFrame) -> DataFrame:
    """Churn, charges, lifetime value and risk by revenue segment, cheapest first."""
    return (
        cx.groupBy("revenue_segment")
        .agg(
            F.sum("customer_count").alias("total_customers"),
            F.sum("churned_customers").alias("churned"),
            mean_r("churn_rate_pct").alias("churn_rate_pct"),
            mean_r("avg_monthly_charges").alias("avg_monthly_charges"),
            mean_r("avg_clv").alias("avg_clv"),
            mean_r("avg_churn_risk_score").alias("avg_risk_score"),
        )
        .orderBy("avg_monthly_charges")
    )


def clv_by_tenure(cx: DataFrame) -> DataFrame:
    """Lifetime value by tenure segment and contract, highest mean first."""
    return (
        cx.groupBy("tenure_segment", "contract_type")
        .agg(
            F.sum("customer_count").alias("total_customers"),
            mean_r("avg_clv").alias("avg_clv"),
            decimal_round(F.sum(as_decimal("total_clv")), 2).alias("total_clv"),
            mean_r("avg_monthly_charges").alias("arpu"),
            mean_r("churn_rate_pct").alias("churn_rate_pct"),
        )
        .orderBy(F.desc("avg_clv"))
    )


def churn_by_internet_service(cx: DataFrame) -> DataFrame:
    """Churn, revenue and service uptake by internet service, highest churn first."""
    return (
        cx.groupBy("internet_service")
        .agg(
            F.sum("customer_count").alias("total_customers"),
            F.sum("churned_customers").alias("churned"),
            mean_r("churn_rate_pct").alias("churn_rate_pct"),
            mean_r("avg_monthly_charges").alias("arpu"),
            mean_r("pct_streaming_tv").alias("pct_streaming_tv"),
            mean_r("pct_tech_support").alias("pct_with_tech_support"),
        )
        .orderBy(F.desc("churn_rate_pct"))
    )


def risk_tier_distribution(cohorts: DataFrame) -> DataFrame:
    """Cohorts, customers, churn, charges and revenue at risk per risk tier.

    Revenue at risk is ``sum(customers) * mean(charges)`` with the unrounded
    mean, computed as ``sum(customers) * sum(charges) / count(charges)``.
    """
    charges = as_decimal("avg_monthly_charges")
    agg = cohorts.groupBy("churn_risk_tier").agg(
        F.count(F.lit(1)).alias("cohort_count"),
        F.sum("total_customers").alias("total_customers"),
        mean_r("churn_rate_pct").alias("actual_churn_rate_pct"),
        mean_r("avg_monthly_charges").alias("avg_monthly_charges"),
        F.sum(charges).alias("_sum_charges"),
        F.count(charges).alias("_n_charges"),
    )
    at_risk = (
        F.col("total_customers").cast("decimal(20,0)") * F.col("_sum_charges")
    ) / F.col("_n_charges").cast("decimal(20,0)")
    return agg.select(
        "churn_risk_tier",
        "cohort_count",
        "total_customers",
        "actual_churn_rate_pct",
        "avg_monthly_charges",
        F.when(F.col("_n_charges") > 0, decimal_round(at_risk, 2)).alias("monthly_revenue_at_risk"),
    ).orderBy(F.desc("actual_churn_rate_pct"))


def revenue_at_risk(cohorts: DataFrame, k: int = 20) -> DataFrame:
    """The k cohorts with the most monthly revenue at risk
    (customers x charges x churn rate), ties broken by the cohort keys."""
    risk = decimal_round(
        F.col("total_customers").cast("decimal(20,0)")
        * as_decimal("avg_monthly_charges")
        * as_decimal("churn_rate_pct")
        / F.lit(100),
        2,
    )
    keys = ["contract_type", "internet_service", "payment_method", "tenure_segment"]
    top = (
        cohorts.withColumn("monthly_revenue_at_risk", risk)
        .orderBy(F.desc_nulls_last("monthly_revenue_at_risk"), *[F.asc_nulls_first(c) for c in keys])
        .limit(k)
    )
    return top.select(
        "contract_type",
        "internet_service",
        "tenure_segment",
        "total_customers",
        "churned",
        "churn_rate_pct",
        "monthly_revenue_at_risk",
        "avg_clv",
        "churn_risk_tier",
    )


def customer_summary(cohorts: DataFrame) -> DataFrame:
    """One-row customer base summary from the cohort table."""
    agg = cohorts.agg(
        F.sum("total_customers").alias("total_customers"),
        F.sum("churned").alias("total_churned"),
        mean_r("avg_monthly_charges").alias("fleet_arpu"),
        mean_r("avg_clv").alias("fleet_avg_clv"),
        decimal_round(
            F.sum(F.col("total_customers").cast("decimal(20,0)") * as_decimal("avg_monthly_charges")), 2
        ).alias("total_monthly_revenue"),
    )
    n, churned = F.col("total_customers"), F.col("total_churned")
    return agg.select(
        "total_customers",
        "total_churned",
        pct_r(churned, n).alias("overall_churn_rate_pct"),
        pct_r(n - churned, n).alias("retention_rate_pct"),
        "fleet_arpu",
        "fleet_avg_clv",
        "total_monthly_revenue",
    )


def churn_headline(cohorts: DataFrame) -> DataFrame:
    """One-row headline of the cohort table: churn from summed counts, ARPU
    and lifetime value as means of cohort means."""
    agg = cohorts.agg(
        F.sum("churned").alias("_churned"),
        F.sum("total_customers").alias("_total"),
        mean_r("avg_monthly_charges").alias("overall_arpu"),
        mean_r("avg_clv").alias("overall_avg_clv"),
    )
    return agg.select(
        pct_r("_churned", "_total").alias("overall_churn_rate_pct"), "overall_arpu", "overall_avg_clv"
    )


# ------------------------------------------------------------ KPI targets

def kpi_targets(kpis: DataFrame, sq: DataFrame) -> DataFrame:
    """Flag hourly network and signal rows against the documented targets:
    drop rate under 2% (excellent) or over 5% (problematic), 5G p50 latency
    under 10 ms with p99 under 30 ms, and good-or-better signal above 80%."""
    drop = F.col("dropped_connection_rate_pct")
    is_5g = F.col("network_type").isin(fx.FAMILY_5G)
    net = kpis.select(
        F.lit("network").alias("kind"),
        "event_date",
        "event_hour",
        "location",
        "network_type",
        "carrier",
        F.when(drop < 2, "excellent").when(drop > 5, "problematic").when(drop.isNotNull(), "normal").alias(
            "drop_rate_band"
        ),
        F.when(is_5g, (F.col("p50_latency_ms") < 10) & (F.col("p99_latency_ms") < 30)).alias(
            "meets_latency_target"
        ),
        F.lit(None).cast("boolean").alias("meets_signal_target"),
    )
    acceptable = as_decimal("pct_excellent_signal") + as_decimal("pct_good_signal")
    sig = sq.select(
        F.lit("signal").alias("kind"),
        "event_date",
        "event_hour",
        F.col("locality").alias("location"),
        F.col("network_type_clean").alias("network_type"),
        F.lit(None).cast("string").alias("carrier"),
        F.lit(None).cast("string").alias("drop_rate_band"),
        F.lit(None).cast("boolean").alias("meets_latency_target"),
        (acceptable > 80).alias("meets_signal_target"),
    )
    return net.unionByName(sig)
