"""Data-quality checks, the quality log and the refresh gate.

A suite of checks on one table runs as a single aggregate: every check is a
pair of conditional counts (rows in scope, rows passing), so a table is
scanned once however many checks it has, and only one small row per table
reaches the driver when the gate looks at statuses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import features as fx
from ..numeric import pct_r
from ..sources.storage import write_table

# Accepted values per checked column.
SIGNAL_CATEGORIES = ["Excellent", "Good", "Fair", "Poor"]
NETWORK_TYPES = ["5G", "5G NSA", "5G SA", "4G", "LTE", "3G"]
PERFORMANCE_TIERS = ["Ultra", "High", "Medium", "Low"]
GENDERS = ["male", "female", "unknown"]
CONTRACT_TYPES = ["Month-to-month", "One year", "Two year"]
INTERNET_SERVICES = ["DSL", "Fiber optic", "No"]


class QualityGateError(RuntimeError):
    """Raised when a quality check has status FAIL."""


@dataclass(frozen=True)
class Check:
    """One data-quality check.

    kind is not_null, range, positive, accepted_values or no_duplicates.
    """

    kind: str
    columns: tuple[str, ...]
    low: float | None = None
    high: float | None = None
    allowed: tuple[str, ...] = ()
    warn_pct: float = 99.0

    @property
    def name(self) -> str:
        cols = ",".join(self.columns)
        if self.kind == "range":
            return f"range({cols},[{_num(self.low)},{_num(self.high)}])"
        return f"{self.kind}({cols})"

    @property
    def column(self) -> str | None:
        return None if self.kind == "no_duplicates" else self.columns[0]

    @property
    def threshold(self) -> float:
        return self.warn_pct if self.kind in ("not_null", "range", "positive") else 0.0

    @property
    def details(self) -> str:
        if self.kind == "accepted_values":
            return "Allowed: [" + ", ".join(f"'{v}'" for v in self.allowed) + "]"
        return ""


def _num(x: float | None) -> str:
    return str(int(x)) if x is not None and float(x).is_integer() else str(x)


def not_null(column: str, warn_pct: float = 99.0) -> Check:
    """All rows are in scope; NULL fails."""
    return Check("not_null", (column,), warn_pct=warn_pct)


def value_range(column: str, low: float, high: float, warn_pct: float = 99.0) -> Check:
    """Non-NULL rows are in scope; inclusive bounds pass (NaN fails)."""
    return Check("range", (column,), low=low, high=high, warn_pct=warn_pct)


def positive_value(column: str, warn_pct: float = 99.0) -> Check:
    """Non-NULL rows are in scope; values above zero pass (NaN passes)."""
    return Check("positive", (column,), warn_pct=warn_pct)


def accepted_values(column: str, allowed: list[str], warn_pct: float = 95.0) -> Check:
    """Non-NULL rows are in scope; exact, case-sensitive members pass."""
    return Check("accepted_values", (column,), allowed=tuple(allowed), warn_pct=warn_pct)


def no_duplicates(columns: list[str], warn_pct: float = 99.0) -> Check:
    """All rows are in scope; distinct key combinations (NULLs equal) pass."""
    return Check("no_duplicates", tuple(columns), warn_pct=warn_pct)


SIGNAL_SUITE = [
    not_null("locality"),
    not_null("event_timestamp"),
    not_null("signal_strength_dbm"),
    not_null("latency_ms"),
    value_range("signal_strength_dbm", -140, -40),
    positive_value("latency_ms"),
    positive_value("throughput_mbps"),
    accepted_values("signal_category", SIGNAL_CATEGORIES),
    no_duplicates(["event_timestamp", "locality"]),
]

SESSION_SUITE = [
    not_null("location"),
    not_null("event_timestamp"),
    not_null("download_mbps"),
    not_null("latency_ms"),
    positive_value("download_mbps"),
    positive_value("upload_mbps"),
    positive_value("latency_ms"),
    value_range("latency_ms", 0, 2000),
    value_range("jitter_ms", 0, 1000),
    accepted_values("network_type", NETWORK_TYPES),
    accepted_values("performance_tier", PERFORMANCE_TIERS),
    no_duplicates(["event_timestamp", "location", "device_model"]),
]

CUSTOMER_SUITE = [
    not_null("customer_id"),
    not_null("monthly_charges"),
    not_null("contract_type"),
    positive_value("monthly_charges"),
    positive_value("tenure_months"),
    value_range("monthly_charges", 0, 500),
    accepted_values("gender", GENDERS),
    accepted_values("contract_type", CONTRACT_TYPES),
    accepted_values("internet_service", INTERNET_SERVICES),
    no_duplicates(["customer_id"]),
]

SUITES = {
    "silver_signal_metrics": SIGNAL_SUITE,
    "silver_network_performance": SESSION_SUITE,
    "silver_customer": CUSTOMER_SUITE,
}


def check_indicators(check: Check) -> tuple[Column, Column]:
    """Per-row (in scope, passes) booleans of a row-level check."""
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return F.lit(True), c.isNotNull()
    if check.kind == "range":
        return c.isNotNull(), c.isNotNull() & c.between(check.low, check.high)
    if check.kind == "positive":
        return c.isNotNull(), c.isNotNull() & (c > 0)
    if check.kind == "accepted_values":
        return c.isNotNull(), c.isNotNull() & c.isin(list(check.allowed))
    raise ValueError(f"{check.kind} is not a row-level check")


def _count_aggs(checks: list[Check]) -> list[Column]:
    aggs = []
    for i, chk in enumerate(checks):
        if chk.kind == "no_duplicates":
            aggs.append(F.count(F.lit(1)).alias(f"t{i}"))
            aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in chk.columns])).alias(f"p{i}"))
        else:
            scope, ok = check_indicators(chk)
            aggs.append(F.count_if(scope).alias(f"t{i}"))
            aggs.append(F.count_if(ok).alias(f"p{i}"))
    return aggs


def _result_structs(table: str, checks: list[Check], total_col, passed_col) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(chk.name).alias("check_name"),
                F.lit(chk.column).cast("string").alias("column_name"),
                F.lit(chk.kind).alias("_kind"),
                F.lit(chk.warn_pct).alias("_warn"),
                passed_col(i).cast("long").alias("passed"),
                total_col(i).cast("long").alias("total"),
                F.lit(chk.threshold).alias("threshold"),
                F.lit(chk.details).alias("details"),
            )
            for i, chk in enumerate(checks)
        ]
    )


def finish_results(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Failed count, rounded pass rate, status and details from passed/total.

    Status compares the unrounded rate: PASS at 100, WARN at the check's
    warning level or above, else FAIL; a duplicate check passes when nothing
    is repeated.  Integer comparisons keep it exact.
    """
    passed, total = F.col("passed"), F.col("total")
    failed = total - passed
    is_dup = F.col("_kind") == "no_duplicates"
    status = (
        F.when(is_dup & (failed == 0), "PASS")
        .when((total > 0) & (passed == total), "PASS")
        .when((total > 0) & (passed * 100 >= total * F.col("_warn")), "WARN")
        .otherwise("FAIL")
    )
    details = F.when(
        is_dup, F.concat(F.format_number(failed, 0), F.lit(" duplicate rows found"))
    ).otherwise(F.col("details"))
    return rows.select(
        *carry,
        "table_name",
        "check_name",
        "column_name",
        "passed",
        failed.alias("failed"),
        "total",
        pct_r(passed, total).alias("pass_rate"),
        status.alias("status"),
        "threshold",
        details.alias("details"),
    )


def run_checks(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """Results of a list of checks on one table, computed in one aggregate."""
    counts = df.agg(*_count_aggs(checks))
    structs = _result_structs(table, checks, lambda i: F.col(f"t{i}"), lambda i: F.col(f"p{i}"))
    return finish_results(counts.select(F.explode(structs).alias("r")).select("r.*"))


def signal_checks(signal: DataFrame) -> DataFrame:
    return run_checks(signal, "silver_signal_metrics", SIGNAL_SUITE)


def session_checks(sessions: DataFrame) -> DataFrame:
    return run_checks(sessions, "silver_network_performance", SESSION_SUITE)


def subscriber_checks(customers: DataFrame) -> DataFrame:
    return run_checks(customers, "silver_customer", CUSTOMER_SUITE)


def quality_results(signal: DataFrame, sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """All 31 checks of the three silver tables."""
    return signal_checks(signal).unionByName(session_checks(sessions)).unionByName(subscriber_checks(customers))


def as_log_rows(results: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Results in the quality log's form: counts as doubles, a missing column
    name as the empty string, threshold dropped, the run's timestamp added."""
    return results.select(
        "table_name",
        "check_name",
        F.coalesce(F.col("column_name"), F.lit("")).alias("column_name"),
        F.col("passed").cast("double").alias("passed"),
        F.col("failed").cast("double").alias("failed"),
        F.col("total").cast("double").alias("total"),
        "pass_rate",
        "status",
        "details",
        F.lit(run_at).cast("timestamp").alias("run_timestamp"),
    )


def append_quality_log(log_rows: DataFrame, log_path: str) -> None:
    """Append rows to the quality log; new columns are added to the schema
    (readers merge file schemas), earlier runs are kept."""
    write_table(log_rows, log_path, mode="append")


def read_quality_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(log_path)


def status_totals(results: DataFrame) -> dict[str, int]:
    """PASS, WARN and FAIL counts (one tiny aggregate row to the driver)."""
    row = results.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("PASS", "WARN", "FAIL")]
    ).first()
    return {s: int(row[s]) for s in ("PASS", "WARN", "FAIL")}


def quality_gate(results: DataFrame) -> None:
    """Raise naming every FAIL check; WARN passes.  Only failing check names
    (at most one row per check) come back to the driver."""
    failed = [
        f"{r.table_name}.{r.check_name}"
        for r in results.filter(F.col("status") == "FAIL").select("table_name", "check_name").collect()
    ]
    if failed:
        raise QualityGateError(f"{len(failed)} quality check(s) failed: " + "; ".join(sorted(failed)))


# --------------------------------------------------------- quality trend

def _indicators_on(check: Check, struct_col: str) -> tuple[Column, Column]:
    """(in scope, passes) of a row-level check on the fields of a struct column."""
    c = F.col(f"{struct_col}.{check.columns[0]}")
    if check.kind == "not_null":
        return F.lit(True), c.isNotNull()
    if check.kind == "range":
        return c.isNotNull(), c.isNotNull() & c.between(check.low, check.high)
    if check.kind == "positive":
        return c.isNotNull(), c.isNotNull() & (c > 0)
    if check.kind == "accepted_values":
        return c.isNotNull(), c.isNotNull() & c.isin(list(check.allowed))
    raise ValueError(f"{check.kind} is not a row-level check")


def quality_trend(bronze: DataFrame) -> DataFrame:
    """Pass rate of each session check per daily refresh, with its change.

    Run D sees the raw rows whose ``file_time`` date is on or before D and
    cleans them as the session job does.  Rather than cleaning the table once
    per run, each dedup key emits a change event on the landing dates where
    the row it keeps changes (the kept row is the minimum of the rows seen so
    far).  Check counts are sums of per-row indicators, so a run's counts are
    the running sum of those change deltas up to its date.  The work is one
    shuffle on the dedup key plus a window over the (few) landing dates.
    """
    from .cleaning import SESSION_KEY, SESSION_RENAMES, _session_kept, _session_parsed

    bronze_cols = bronze.columns
    run_dates = bronze.select(fx.utc_date("file_time").alias("run_date")).distinct()

    kept = _session_parsed(bronze).filter(_session_kept(bronze)).withColumn("_fdate", fx.utc_date("file_time"))
    row = F.struct(*[F.col(c) for c in bronze_cols])
    per_day = kept.groupBy(*SESSION_KEY, "_fdate").agg(F.min(row).alias("_row"))
    w = Window.partitionBy(*[F.col(k) for k in SESSION_KEY]).orderBy("_fdate")
    running = per_day.withColumn("_best", F.min("_row").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("_prev", F.lag("_best").over(w))
    changes = running.filter(~F.col("_best").eqNullSafe(F.col("_prev")))

    def silver_view(struct_col: str) -> Column:
        raw = {SESSION_RENAMES.get(c, c): F.col(f"{struct_col}.{c}") for c in bronze_cols}
        return F.struct(
            raw["location"].alias("location"),
            fx.parse_event_time(raw["record_time"]).alias("event_timestamp"),
            raw["download_mbps"].alias("download_mbps"),
            raw["upload_mbps"].alias("upload_mbps"),
            raw["latency_ms"].alias("latency_ms"),
            raw["jitter_ms"].alias("jitter_ms"),
            raw["network_type"].alias("network_type"),
            fx.performance_tier(raw["download_mbps"]).alias("performance_tier"),
        )

    views = changes.select(
        "_fdate",
        silver_view("_best").alias("n"),
        F.when(F.col("_prev").isNotNull(), silver_view("_prev")).alias("o"),
    )
    row_checks = [c for c in SESSION_SUITE if c.kind != "no_duplicates"]
    had_old = F.col("o").isNotNull()

    def delta(new: Column, old: Column) -> Column:
        return F.when(new, 1).otherwise(0) - F.when(had_old & old, 1).otherwise(0)

    deltas = []
    for i, chk in enumerate(row_checks):
        scope_n, ok_n = _indicators_on(chk, "n")
        scope_o, ok_o = _indicators_on(chk, "o")
        deltas += [delta(scope_n, scope_o).alias(f"t{i}"), delta(ok_n, ok_o).alias(f"p{i}")]
    # A key seen for the first time adds one clean row and one distinct key.
    deltas.append(F.when(had_old, 0).otherwise(1).alias("keys"))
    names = [f"t{i}" for i in range(len(row_checks))] + [f"p{i}" for i in range(len(row_checks))] + ["keys"]
    per_date = views.select("_fdate", *deltas).groupBy("_fdate").agg(*[F.sum(n).alias(n) for n in names])

    dated = run_dates.join(per_date, F.col("run_date") == F.col("_fdate"), "left")
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = dated.select(
        "run_date", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(upto).alias(n) for n in names]
    )

    checks = row_checks + [c for c in SESSION_SUITE if c.kind == "no_duplicates"]
    n_rows = len(row_checks)
    structs = _result_structs(
        "silver_network_performance",
        checks,
        lambda i: F.col(f"t{i}") if i < n_rows else F.col("keys"),
        lambda i: F.col(f"p{i}") if i < n_rows else F.col("keys"),
    )
    exploded = cumulative.select("run_date", F.explode(structs).alias("r")).select("run_date", "r.*")
    finished = finish_results(exploded, carry=("run_date",))
    prev = F.lag("pass_rate").over(Window.partitionBy("check_name").orderBy("run_date"))
    change = F.round(F.col("pass_rate").cast("decimal(12,2)") - prev.cast("decimal(12,2)"), 2).cast("double")
    return finished.select(
        "run_date",
        "check_name",
        "pass_rate",
        "status",
        prev.alias("previous_pass_rate"),
        F.when(prev.isNotNull(), change).alias("change"),
    )
