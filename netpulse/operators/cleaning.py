"""Silver cleaning jobs: parse, filter, deduplicate and derive.

Deduplication keeps, per key, the first row in ascending order of all
columns (NULLs first).  It is a ``min`` over a struct of the row, which
Spark combines on the map side before the shuffle, so a key repeated many
times costs one partial row per task rather than a sort of every copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import features as fx
from ..numeric import pct_r

SESSION_KEY = ["event_timestamp", "location", "device_model"]
SIGNAL_KEY = ["event_timestamp", "locality", "signal_strength_dbm"]
CUSTOMER_KEY = ["customer_id"]


def first_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key (NULL keys equal): the first by ``order`` ascending,
    NULLs first, where ``order`` defaults to every column in table order."""
    order = order or df.columns
    rest = [c for c in df.columns if c not in order]
    row = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    kept = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.min(row).alias("_row"))
    # Keys come from the grouping columns, so that filters on them apply
    # before the shuffle; grouping would turn -0.0 into 0.0, so not doubles.
    grouped = {k: f"_k{i}" for i, k in enumerate(keys) if dict(df.dtypes)[k] not in ("double", "float")}
    return kept.select(*[F.col(grouped.get(c, f"_row.{c}")).alias(c) for c in df.columns])


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with NULL in any listed column (NaN is a value and stays)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def keep_in_range(df: DataFrame, rules: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows whose columns lie in inclusive ranges (``None`` leaves a side
    open); NULL fails, and NaN fails any upper bound."""
    cond = F.lit(True)
    for c, (low, high) in rules.items():
        col = F.col(c)
        cond = cond & col.isNotNull()
        if low is not None:
            cond = cond & (col >= low)
        if high is not None:
            cond = cond & (col <= high)
    return df.filter(cond)


# ---------------------------------------------------------------- sessions

def _session_parsed(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("event_timestamp", fx.parse_event_time("record_time"))


def _session_kept(df: DataFrame) -> Column:
    """Row predicate of the session cleaning filters (NULL checks and signs)."""
    return (
        F.col("event_timestamp").isNotNull()
        & F.col("location").isNotNull()
        & F.col("download_speed_mbps").isNotNull()
        & F.col("latency_ms").isNotNull()
        & (F.col("latency_ms") > 0)
        & (F.col("download_speed_mbps") > 0)
    )


SESSION_RENAMES = {
    "download_speed_mbps": "download_mbps",
    "upload_speed_mbps": "upload_mbps",
    "battery_level_pct": "battery_pct",
    "video_streaming_quality": "video_quality_score",
    "network_congestion_level": "congestion_level",
}


def clean_sessions(bronze: DataFrame, silver_at: dt.datetime) -> DataFrame:
    """Silver session rows from bronze session rows.

    Parses the event time strictly, drops rows missing time, location,
    download or latency and rows without positive latency and download,
    keeps one row per (time, location, device) and derives date parts,
    throughput, the network quality index and the performance tier.
    """
    return session_columns(first_per_key(usable_sessions(bronze), SESSION_KEY, order=bronze.columns), silver_at)


def usable_sessions(bronze: DataFrame) -> DataFrame:
    """Bronze session rows that pass the filters, with their parsed time."""
    return _session_parsed(bronze).filter(_session_kept(bronze))


def session_columns(rows: DataFrame, silver_at: dt.datetime, also: list[str] | None = None) -> DataFrame:
    """Silver columns of bronze session rows that stand once per key, with
    further columns of theirs behind them."""
    return rows.withColumnsRenamed(SESSION_RENAMES).select(
        "event_timestamp",
        "location",
        "signal_strength_dbm",
        "download_mbps",
        "upload_mbps",
        "latency_ms",
        "jitter_ms",
        "network_type",
        "device_model",
        "carrier",
        "band",
        "battery_pct",
        "temperature_c",
        "connected_duration_min",
        "handover_count",
        "data_usage_mb",
        "video_quality_score",
        fx.parse_flag("vonr_enabled").alias("vonr_enabled_bool"),
        "congestion_level",
        "ping_ms",
        fx.parse_flag("dropped_connection").alias("dropped_connection"),
        fx.utc_date("event_timestamp").alias("event_date"),
        fx.utc_hour("event_timestamp").alias("event_hour"),
        (F.col("download_mbps") + F.col("upload_mbps")).alias("total_throughput_mbps"),
        fx.network_quality_index("latency_ms", "download_mbps", "jitter_ms").alias("network_quality_index"),
        fx.performance_tier("download_mbps").alias("performance_tier"),
        "_ingestion_timestamp",
        "_batch_id",
        F.lit(silver_at).cast("timestamp").alias("_silver_timestamp"),
        *(also or []),
    )


# ------------------------------------------------------------------ signal

def _signal_not_null() -> Column:
    return (
        F.col("signal_strength_dbm").isNotNull()
        & F.col("latency_ms").isNotNull()
        & F.col("locality").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )


def _signal_in_range() -> Column:
    return F.col("signal_strength_dbm").between(-140, -40)


def _signal_latency_ok() -> Column:
    return F.col("latency_ms") > 0


def _signal_throughput_ok() -> Column:
    return F.col("data_throughput_mbps") >= 0


def clean_signal(bronze: DataFrame, silver_at: dt.datetime) -> DataFrame:
    """Silver signal rows from bronze signal rows.

    Parses the time strictly, requires strength, latency, locality and time,
    keeps -140 <= dBm <= -40, positive latency and non-negative throughput,
    keeps one row per (time, locality, strength), then classifies and scores.
    """
    bronze_cols = bronze.columns
    parsed = bronze.withColumn("event_timestamp", fx.parse_event_time("reading_time"))
    kept = parsed.filter(
        _signal_not_null()
        & _signal_in_range()
        & _signal_latency_ok()
        & F.coalesce(_signal_throughput_ok(), F.lit(False))
    )
    deduped = first_per_key(kept, SIGNAL_KEY, order=bronze_cols)
    ts = F.col("event_timestamp")
    date = fx.utc_date(ts)
    return deduped.withColumnRenamed("data_throughput_mbps", "throughput_mbps").select(
        "event_timestamp",
        "locality",
        "latitude",
        "longitude",
        "signal_strength_dbm",
        "signal_quality_pct",
        "throughput_mbps",
        "latency_ms",
        "network_type",
        "bb60c_dbm",
        "srsran_dbm",
        "bladerfxa9_dbm",
        date.alias("event_date"),
        fx.utc_hour(ts).alias("event_hour"),
        F.month(date).alias("event_month"),
        F.year(date).alias("event_year"),
        fx.network_family("network_type").alias("network_type_clean"),
        fx.signal_category("signal_strength_dbm").alias("signal_category"),
        fx.signal_score("signal_strength_dbm").alias("signal_score"),
        "_ingestion_timestamp",
        "_batch_id",
        F.lit(silver_at).cast("timestamp").alias("_silver_timestamp"),
    )


# --------------------------------------------------------------- customers

YES_COLUMNS = [
    "partner",
    "dependents",
    "phone_service",
    "online_security",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "churn",
]


def customer_columns() -> list[Column]:
    """Silver customer columns of a raw customer row, without lineage."""
    yes = {c: fx.yes_flag(c) for c in YES_COLUMNS}
    return [
        F.trim("customer_id").alias("customer_id"),
        F.lower(F.trim("gender")).alias("gender"),
        F.when(F.col("senior_citizen") == 1, F.lit(True))
        .when(F.col("senior_citizen") == 0, F.lit(False))
        .alias("senior_citizen"),
        yes["partner"].alias("partner"),
        yes["dependents"].alias("dependents"),
        F.col("tenure").alias("tenure_months"),
        fx.tenure_segment("tenure").alias("tenure_segment"),
        yes["phone_service"].alias("phone_service"),
        F.trim("internet_service").alias("internet_service"),
        yes["online_security"].alias("online_security"),
        yes["tech_support"].alias("tech_support"),
        yes["streaming_tv"].alias("streaming_tv"),
        yes["streaming_movies"].alias("streaming_movies"),
        F.trim("contract").alias("contract_type"),
        yes["paperless_billing"].alias("paperless_billing"),
        F.trim("payment_method").alias("payment_method"),
        F.col("monthly_charges"),
        fx.parse_amount("total_charges").alias("total_charges"),
        fx.revenue_segment("monthly_charges").alias("revenue_segment"),
        yes["churn"].alias("churn"),
        fx.lifetime_value("monthly_charges", "tenure").alias("clv"),
        fx.churn_risk_score(
            F.trim("contract"), "tenure", "monthly_charges", F.trim("internet_service")
        ).alias("churn_risk_score"),
    ]


def customer_rows(bronze: DataFrame, silver_at: dt.datetime, with_multiple_lines: bool = False) -> DataFrame:
    """Converted customer rows before filtering and deduplication.

    ``with_multiple_lines`` appends the trimmed raw ``multiple_lines`` text
    after the silver columns (the customer dimension tracks it).
    """
    extra = [F.trim("multiple_lines").alias("multiple_lines")] if with_multiple_lines else []
    return bronze.select(
        *customer_columns(),
        "_ingestion_timestamp",
        "_batch_id",
        F.lit(silver_at).cast("timestamp").alias("_silver_timestamp"),
        *extra,
    )


def _customer_kept() -> Column:
    return (
        F.col("customer_id").isNotNull()
        & F.col("monthly_charges").isNotNull()
        & (F.col("monthly_charges") > 0)
    )


def clean_subscribers(bronze: DataFrame, silver_at: dt.datetime, with_multiple_lines: bool = False) -> DataFrame:
    """Silver customer rows: trimmed text, yes/no flags, parsed amounts,
    segments, lifetime value and a rule-based churn risk score; one row per
    trimmed id (the first by all output columns).  With
    ``with_multiple_lines`` the kept raw row's trimmed ``multiple_lines``
    comes along as a last column."""
    rows = customer_rows(bronze, silver_at, with_multiple_lines).filter(_customer_kept())
    return first_per_key(rows, CUSTOMER_KEY)


def overall_churn_rate(customers: DataFrame) -> DataFrame:
    """One row: customers, churned and the churn rate in percent."""
    agg = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn").eqNullSafe(True)).alias("churned"),
    )
    return agg.select("customers", "churned", pct_r("churned", "customers").alias("churn_rate_pct"))


# ----------------------------------------------------------------- funnel

def _funnel_rows(table: str, steps: list[tuple[str, str, str, str]]) -> Column:
    """Array of step structs from aggregate column names:
    (check, rows after the step, rows entering it, denominator)."""
    return F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("check_name"),
                F.col(passed).alias("passed"),
                (F.col(entering) - F.col(passed)).alias("failed"),
                F.col(total).alias("total"),
            )
            for name, passed, entering, total in steps
        ]
    )


def _funnel_status(df: DataFrame) -> DataFrame:
    return df.select(
        "table_name",
        "check_name",
        "passed",
        "failed",
        "total",
        pct_r("passed", "total").alias("pass_rate"),
        F.when(F.col("failed") == 0, "PASS")
        .when(F.col("passed") * 100 > F.col("total") * 95, "WARN")
        .otherwise("FAIL")
        .alias("status"),
    )


def _explode_steps(counts: DataFrame, table: str, steps: list[tuple[str, str, str, str]]) -> DataFrame:
    return counts.select(F.explode(_funnel_rows(table, steps)).alias("r")).select("r.*")


def cleaning_funnel(bronze_signal: DataFrame, bronze_sessions: DataFrame, bronze_customers: DataFrame) -> DataFrame:
    """Rows surviving and removed per cleaning step of the three silver jobs.

    Each table is scanned once: the cumulative step predicates are counted in
    one aggregate, and the dedup survivors are the distinct keys among the
    rows left after the filters.  ``failed`` counts what the step removed;
    the rate divides by the raw count, except for deduplication, which
    divides by the rows entering it.
    """
    sig = bronze_signal.withColumn("event_timestamp", fx.parse_event_time("reading_time"))
    s1 = _signal_not_null()
    s2 = s1 & _signal_in_range()
    s3 = s2 & _signal_latency_ok()
    s4 = s3 & F.coalesce(_signal_throughput_ok(), F.lit(False))
    sig_counts = sig.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(s1).alias("s1"),
        F.count_if(s2).alias("s2"),
        F.count_if(s3).alias("s3"),
        F.count_if(s4).alias("s4"),
        F.count_distinct(F.when(s4, F.struct(*[F.col(k) for k in SIGNAL_KEY]))).alias("s5"),
    )
    sig_rows = _explode_steps(
        sig_counts,
        "signal_metrics",
        [
            ("Null removal", "s1", "raw", "raw"),
            ("Signal range (-140 to -40 dBm)", "s2", "s1", "raw"),
            ("Latency > 0", "s3", "s2", "raw"),
            ("Throughput >= 0", "s4", "s3", "raw"),
            ("Deduplication", "s5", "s4", "s4"),
        ],
    )

    ses = _session_parsed(bronze_sessions)
    ses_not_null = (
        F.col("event_timestamp").isNotNull()
        & F.col("location").isNotNull()
        & F.col("download_speed_mbps").isNotNull()
        & F.col("latency_ms").isNotNull()
    )
    ses_counts = ses.agg(F.count(F.lit(1)).alias("raw"), F.count_if(ses_not_null).alias("s1"))
    ses_rows = _explode_steps(ses_counts, "network_performance", [("Null removal", "s1", "raw", "raw")])

    cus_counts = bronze_customers.agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(F.col("customer_id").isNotNull()).alias("s1")
    )
    cus_rows = _explode_steps(cus_counts, "customer", [("CustomerID not null", "s1", "raw", "raw")])

    return _funnel_status(sig_rows.unionByName(ses_rows).unionByName(cus_rows))


# ------------------------------------------------------------ null counts

def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column of each table: NULL, or NaN in floating
    columns.  One aggregate per table; rows come out of an ``explode``."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_total")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            missing = c.isNull()
            if field.dataType.typeName() in ("double", "float"):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(f"_n{i}"))
        counted = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.col("_total").alias("total"), F.explode(entries).alias("e"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "e.column_name",
        "e.null_count",
        "total",
        pct_r("e.null_count", "total").alias("null_pct"),
    )
