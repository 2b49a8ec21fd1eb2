"""Column functions shared by the batch jobs, the stream and the dashboards.

Each function maps columns to a column and stays a built-in Spark expression,
so it runs inside whole-stage code generation.  Bands are tried in order and a
NULL input falls through to the last label unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..numeric import NAN, as_decimal, decimal_round

# Raw event-time text: date, time and exactly six fractional digits, UTC.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS Z"

# Signal categories by received strength in dBm, strongest first.
SIGNAL_CATEGORIES = ["Excellent", "Good", "Fair", "Poor"]
# Longer labels of the same bands used by the throughput-by-band report.
SIGNAL_BAND_LABELS = [
    "Excellent (>-80dBm)",
    "Good (-80 to -90dBm)",
    "Fair (-90 to -100dBm)",
    "Poor (<-100dBm)",
]
# Lower bounds (inclusive) of the first three signal bands.
SIGNAL_BOUNDS = [-80, -90, -100]

# Performance tiers by download speed in Mbps, fastest first.
PERFORMANCE_TIERS = ["Ultra", "High", "Medium", "Low"]
PERFORMANCE_BOUNDS = [500, 100, 25]

# Network-type text mapped to its generation family after upper-casing.
FAMILY_5G = ["5G", "5G NSA", "5G SA"]
FAMILY_4G = ["4G", "LTE"]

# Boolean words accepted in raw flag text (compared trimmed, lower case).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

TENURE_SEGMENTS = ["New (0-6m)", "Growing (7-24m)", "Established (25-48m)", "Loyal (48m+)"]
REVENUE_SEGMENTS = ["Low (<$30)", "Mid ($30-70)", "High ($70+)"]
RISK_TIERS = ["Critical", "High", "Medium", "Low"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSSSSS`` as a UTC instant; other text is NULL."""
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(EVENT_TIME_FORMAT))
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def time_key(date: Column | str, hour: Column | str) -> Column:
    """``yyyyMMddHH`` as a number, from a date and an hour."""
    d = _col(date)
    return (
        F.year(d).cast("long") * 1_000_000
        + F.month(d).cast("long") * 10_000
        + F.dayofmonth(d).cast("long") * 100
        + _col(hour).cast("long")
    )


def signal_category(dbm: Column | str, labels: list[str] = SIGNAL_CATEGORIES) -> Column:
    """Excellent at -80 dBm or more, Good at -90, Fair at -100, else Poor (NULL too)."""
    dbm = _col(dbm)
    return (
        F.when(dbm >= SIGNAL_BOUNDS[0], labels[0])
        .when(dbm >= SIGNAL_BOUNDS[1], labels[1])
        .when(dbm >= SIGNAL_BOUNDS[2], labels[2])
        .otherwise(labels[3])
    )


def network_family(network_type: Column | str) -> Column:
    """5G for 5G/5G NSA/5G SA, 4G/LTE for 4G/LTE, 3G for 3G (upper-cased,
    untrimmed); any other text is kept as it was, NULL stays NULL."""
    t = _col(network_type)
    up = F.upper(t)
    return (
        F.when(up.isin(FAMILY_5G), "5G")
        .when(up.isin(FAMILY_4G), "4G/LTE")
        .when(up == "3G", "3G")
        .otherwise(t)
    )


def signal_score(dbm: Column | str) -> Column:
    """``(dbm + 140) / 100 * 100`` rounded half up to 2 places; not clamped."""
    dbm = _col(dbm)
    exact = decimal_round(as_decimal(dbm) + F.lit(140), 2)
    return F.when(F.isnan(dbm), F.lit(NAN)).otherwise(exact)


def parse_flag(text: Column | str) -> Column:
    """Boolean from flag text: true/t/yes/y/1 or false/f/no/n/0, any case,
    outer spaces ignored; anything else is NULL."""
    v = F.lower(F.trim(_col(text)))
    return F.when(v.isin(TRUE_WORDS), F.lit(True)).when(v.isin(FALSE_WORDS), F.lit(False))


def yes_flag(text: Column | str) -> Column:
    """True only for text equal to YES ignoring case; all else, NULL too, false."""
    return F.upper(_col(text)).eqNullSafe("YES")


def network_quality_index(latency: Column | str, download: Column | str, jitter: Column | str) -> Column:
    """``(100 - latency) * 0.3 + download / 10 * 0.4 + (10 - jitter) * 0.3``,
    rounded half up to 2 places; NULL if an input is NULL, NaN if one is NaN."""
    lat, down, jit = _col(latency), _col(download), _col(jitter)
    exact = (
        (F.lit(100) - as_decimal(lat)) * F.lit(0.3).cast("decimal(2,1)")
        + as_decimal(down) / F.lit(10) * F.lit(0.4).cast("decimal(2,1)")
        + (F.lit(10) - as_decimal(jit)) * F.lit(0.3).cast("decimal(2,1)")
    )
    any_nan = F.isnan(lat) | F.isnan(down) | F.isnan(jit)
    return F.when(any_nan, F.lit(NAN)).otherwise(decimal_round(exact, 2))


def performance_tier(download: Column | str) -> Column:
    """Ultra at 500 Mbps or more, High at 100, Medium at 25, else Low."""
    d = _col(download)
    return (
        F.when(d >= PERFORMANCE_BOUNDS[0], PERFORMANCE_TIERS[0])
        .when(d >= PERFORMANCE_BOUNDS[1], PERFORMANCE_TIERS[1])
        .when(d >= PERFORMANCE_BOUNDS[2], PERFORMANCE_TIERS[2])
        .otherwise(PERFORMANCE_TIERS[3])
    )


def parse_amount(text: Column | str) -> Column:
    """Amount text with every space removed, as a double; blank or junk is NULL."""
    return F.regexp_replace(_col(text), " ", "").try_cast("double")


def lifetime_value(monthly: Column | str, tenure: Column | str) -> Column:
    """``monthly * tenure`` rounded half up to 2 places."""
    m, t = _col(monthly), _col(tenure)
    exact = decimal_round(as_decimal(m) * t.cast("decimal(10,0)"), 2)
    return F.when(F.isnan(m), F.lit(NAN)).otherwise(exact)


def tenure_segment(months: Column | str) -> Column:
    """New up to 6 months, Growing up to 24, Established up to 48, else Loyal."""
    m = _col(months)
    return (
        F.when(m <= 6, TENURE_SEGMENTS[0])
        .when(m <= 24, TENURE_SEGMENTS[1])
        .when(m <= 48, TENURE_SEGMENTS[2])
        .otherwise(TENURE_SEGMENTS[3])
    )


def revenue_segment(monthly: Column | str) -> Column:
    """Low under $30, Mid under $70, else High."""
    m = _col(monthly)
    return (
        F.when(m < 30, REVENUE_SEGMENTS[0])
        .when(m < 70, REVENUE_SEGMENTS[1])
        .otherwise(REVENUE_SEGMENTS[2])
    )


def churn_risk_score(
    contract: Column | str, tenure: Column | str, monthly: Column | str, internet: Column | str
) -> Column:
    """Rule score from 25 to 100: contract (40 month-to-month, else 10), tenure
    (30 up to 6 months, 20 up to 12, else 5), charges (20 above $70, else 10)
    and fibre internet (10)."""
    c, t, m, i = _col(contract), _col(tenure), _col(monthly), _col(internet)
    score = (
        F.when(c == "Month-to-month", 40).otherwise(10)
        + F.when(t <= 6, 30).when(t <= 12, 20).otherwise(5)
        + F.when(m > 70, 20).otherwise(10)
        + F.when(i == "Fiber optic", 10).otherwise(0)
    )
    return score.cast("double")


def churn_risk_tier(rate_pct: Column | str) -> Column:
    """Critical at 50% churn or more, High at 30, Medium at 15, else Low."""
    r = _col(rate_pct)
    return (
        F.when(r >= 50, RISK_TIERS[0])
        .when(r >= 30, RISK_TIERS[1])
        .when(r >= 15, RISK_TIERS[2])
        .otherwise(RISK_TIERS[3])
    )


def network_health_score(
    avg_latency: Column | str, avg_download: Column | str, drop_pct: Column | str, avg_nqi: Column | str
) -> Column:
    """``(100 - latency) * 0.25 + download / 10 * 0.35 + (100 - drop_pct * 10) * 0.2
    + nqi * 0.2`` on already rounded KPI columns, rounded half up to 2 places."""
    lat, down, drop, nqi = (_col(x) for x in (avg_latency, avg_download, drop_pct, avg_nqi))
    exact = (
        (F.lit(100) - as_decimal(lat)) * F.lit(0.25).cast("decimal(3,2)")
        + as_decimal(down) / F.lit(10) * F.lit(0.35).cast("decimal(3,2)")
        + (F.lit(100) - as_decimal(drop) * F.lit(10)) * F.lit(0.2).cast("decimal(2,1)")
        + as_decimal(nqi) * F.lit(0.2).cast("decimal(2,1)")
    )
    any_nan = F.isnan(lat) | F.isnan(down) | F.isnan(drop) | F.isnan(nqi)
    return F.when(any_nan, F.lit(NAN)).otherwise(decimal_round(exact, 2))


def daypart(hour: Column | str) -> Column:
    """Part of day: night 0-5, morning 6-11, afternoon 12-16, evening_peak
    17-20 (5 to 9 pm), late_evening 21-23."""
    h = _col(hour)
    return (
        F.when(h.between(0, 5), "night")
        .when(h.between(6, 11), "morning")
        .when(h.between(12, 16), "afternoon")
        .when(h.between(17, 20), "evening_peak")
        .when(h.between(21, 23), "late_evening")
    )


def surrogate_key(*cols: Column | str) -> Column:
    """Stable 64-bit key of a natural key; NULLs are equal to each other and
    distinct from every value, and column positions matter."""
    parts = []
    for c in cols:
        c = _col(c)
        parts.extend([c.isNull(), c])
    return F.xxhash64(*parts)
