"""DuckDB SQL that states what the report jobs return, over the raw tables
registered as views under their own names.

Each constant is one self-contained query: it re-derives the clean tables
and the gold tables it needs with common table expressions, written
independently of the Spark code, so the tests can compare the two.  Means
and ratios are rounded half up from exact integer arithmetic on hundredths
(DuckDB divides decimals in floating point), which matches the Spark jobs'
decimal arithmetic for measures carrying up to two decimals.
"""

from __future__ import annotations


# ------------------------------------------------------------ SQL helpers

def _hundredths(x: str) -> str:
    """A 2-decimal measure in hundredths, as an integral double.  Doubles add
    integers exactly below 2^53, and no cast can meet a NaN (DuckDB may fold
    a NaN guard away after a range filter)."""
    return f"round(({x})::DOUBLE * 100)"


def mean(x: str, places: int = 2) -> str:
    """Exact mean of a 2-decimal measure rounded half up; NaN if any NaN."""
    s, n, k = f"sum({_hundredths(x)})", f"count({x})", 10**places
    return (
        f"(CASE WHEN bool_or(isnan(({x})::DOUBLE)) THEN 'NaN'::DOUBLE WHEN {n} = 0 THEN NULL "
        f"ELSE sign({s}) * floor((2 * abs({s}) * {k} + 100 * {n}) / (200 * {n})) / {float(k)} END)"
    )


def total(x: str) -> str:
    """Exact sum of a 2-decimal measure; NaN if any NaN."""
    return f"(CASE WHEN count({x}) = 0 THEN NULL ELSE sum({_hundredths(x)}) / 100.0 END)"


def cnt(cond: str) -> str:
    """Rows meeting a condition (0, never NULL, when none do)."""
    return f"count(*) FILTER (WHERE {cond})"


def pct(part: str, whole: str) -> str:
    """``part / whole * 100`` rounded half up to 2 places from counts; 0 if whole is 0."""
    return f"(CASE WHEN ({whole}) > 0 THEN floor((20000 * ({part}) + ({whole})) / (2 * ({whole}))) / 100.0 ELSE 0.0 END)"


def half_up(units: str, divisor: int) -> str:
    """``units / divisor`` rounded half away from zero to an integer."""
    return f"(sign({units}) * floor((abs({units}) + {divisor // 2}) / {divisor}))"


def r2(x: str) -> str:
    """Rounding of one computed double to 2 places, keeping NaN."""
    return f"(CASE WHEN isnan({x}) THEN {x} ELSE round({x}, 2) END)"


def flag(x: str) -> str:
    return (
        f"(CASE WHEN lower(trim({x})) IN ('true','t','yes','y','1') THEN true "
        f"WHEN lower(trim({x})) IN ('false','f','no','n','0') THEN false END)"
    )


def yes(x: str) -> str:
    return f"coalesce(upper({x}) = 'YES', false)"


def category(x: str, labels=("Excellent", "Good", "Fair", "Poor")) -> str:
    return (
        f"(CASE WHEN {x} >= -80 THEN '{labels[0]}' WHEN {x} >= -90 THEN '{labels[1]}' "
        f"WHEN {x} >= -100 THEN '{labels[2]}' ELSE '{labels[3]}' END)"
    )


def family(x: str) -> str:
    return (
        f"(CASE WHEN upper({x}) IN ('5G','5G NSA','5G SA') THEN '5G' WHEN upper({x}) IN ('4G','LTE') THEN '4G/LTE' "
        f"WHEN upper({x}) = '3G' THEN '3G' ELSE {x} END)"
    )


def tier(x: str) -> str:
    return f"(CASE WHEN {x} >= 500 THEN 'Ultra' WHEN {x} >= 100 THEN 'High' WHEN {x} >= 25 THEN 'Medium' ELSE 'Low' END)"


def risk_tier(x: str) -> str:
    return f"(CASE WHEN {x} >= 50 THEN 'Critical' WHEN {x} >= 30 THEN 'High' WHEN {x} >= 15 THEN 'Medium' ELSE 'Low' END)"


def _order_all(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


TIME_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}"

SESSION_COLUMNS = [
    "record_time", "location", "signal_strength_dbm", "download_speed_mbps", "upload_speed_mbps", "latency_ms",
    "jitter_ms", "network_type", "device_model", "carrier", "band", "battery_level_pct", "temperature_c",
    "connected_duration_min", "handover_count", "data_usage_mb", "video_streaming_quality", "vonr_enabled",
    "network_congestion_level", "ping_ms", "dropped_connection", "source_file", "file_time",
]
SIGNAL_COLUMNS = [
    "reading_time", "locality", "latitude", "longitude", "signal_strength_dbm", "signal_quality_pct",
    "data_throughput_mbps", "latency_ms", "network_type", "bb60c_dbm", "srsran_dbm", "bladerfxa9_dbm",
    "source_file", "file_time",
]
CUSTOMER_OUTPUT = [
    "customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure_months", "tenure_segment",
    "phone_service", "internet_service", "online_security", "tech_support", "streaming_tv", "streaming_movies",
    "contract_type", "paperless_billing", "payment_method", "monthly_charges", "total_charges", "revenue_segment",
    "churn", "clv", "churn_risk_score",
]

# Network quality index x 10^4 as an integer:
# (100 - lat) * 0.3 + down / 10 * 0.4 + (10 - jit) * 0.3 on hundredths.
NQI_UNITS = (
    "((10000 - round(latency_ms * 100)) * 30 + round(download_speed_mbps * 100) * 4"
    " + (1000 - round(jitter_ms * 100)) * 30)"
)
NQI = f"({half_up(NQI_UNITS, 100)} / 100.0)"

# Clean session rows (parse, filter, first row per key, derived columns).
SILVER_SESSIONS_CTE = f"""
ses_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(record_time, '{TIME_PATTERN}')
              THEN try_strptime(record_time, '%Y-%m-%d %H:%M:%S.%f') END AS event_timestamp
  FROM session_records
),
ses_kept AS (
  SELECT * FROM ses_parsed
  WHERE event_timestamp IS NOT NULL AND location IS NOT NULL AND download_speed_mbps IS NOT NULL
    AND latency_ms IS NOT NULL AND latency_ms > 0 AND download_speed_mbps > 0
),
ses_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_timestamp, location, device_model
                                 ORDER BY {_order_all(SESSION_COLUMNS)}) AS _rn
    FROM ses_kept) WHERE _rn = 1
),
silver_sessions AS (
  SELECT event_timestamp, location, signal_strength_dbm, download_speed_mbps AS download_mbps,
         upload_speed_mbps AS upload_mbps, latency_ms, jitter_ms, network_type, device_model, carrier, band,
         battery_level_pct AS battery_pct, temperature_c, connected_duration_min, handover_count, data_usage_mb,
         video_streaming_quality AS video_quality_score, {flag('vonr_enabled')} AS vonr_enabled_bool,
         network_congestion_level AS congestion_level, ping_ms, {flag('dropped_connection')} AS dropped_connection,
         CAST(event_timestamp AS DATE) AS event_date, hour(event_timestamp)::INTEGER AS event_hour,
         download_speed_mbps + upload_speed_mbps AS total_throughput_mbps,
         {NQI} AS network_quality_index, {tier('download_speed_mbps')} AS performance_tier
  FROM ses_first
)"""

SILVER_SIGNAL_CTE = f"""
sig_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(reading_time, '{TIME_PATTERN}')
              THEN try_strptime(reading_time, '%Y-%m-%d %H:%M:%S.%f') END AS event_timestamp
  FROM signal_readings
),
sig_kept AS (
  SELECT * FROM sig_parsed
  WHERE signal_strength_dbm IS NOT NULL AND latency_ms IS NOT NULL AND locality IS NOT NULL
    AND event_timestamp IS NOT NULL AND signal_strength_dbm BETWEEN -140 AND -40 AND latency_ms > 0
    AND data_throughput_mbps >= 0
),
sig_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_timestamp, locality, signal_strength_dbm
                                 ORDER BY {_order_all(SIGNAL_COLUMNS)}) AS _rn
    FROM sig_kept) WHERE _rn = 1
),
silver_signal AS (
  SELECT event_timestamp, locality, latitude, longitude, signal_strength_dbm, signal_quality_pct,
         data_throughput_mbps AS throughput_mbps, latency_ms, network_type, bb60c_dbm, srsran_dbm, bladerfxa9_dbm,
         CAST(event_timestamp AS DATE) AS event_date, hour(event_timestamp)::INTEGER AS event_hour,
         month(event_timestamp)::INTEGER AS event_month, year(event_timestamp)::INTEGER AS event_year,
         {family('network_type')} AS network_type_clean, {category('signal_strength_dbm')} AS signal_category,
         (round(signal_strength_dbm * 100) + 14000) / 100.0 AS signal_score
  FROM sig_first
)"""

SILVER_CUSTOMERS_CTE = f"""
cus_rows AS (
  SELECT trim(customer_id) AS customer_id, lower(trim(gender)) AS gender,
         CASE WHEN senior_citizen = 1 THEN true WHEN senior_citizen = 0 THEN false END AS senior_citizen,
         {yes('partner')} AS partner, {yes('dependents')} AS dependents, tenure AS tenure_months,
         CASE WHEN tenure <= 6 THEN 'New (0-6m)' WHEN tenure <= 24 THEN 'Growing (7-24m)'
              WHEN tenure <= 48 THEN 'Established (25-48m)' ELSE 'Loyal (48m+)' END AS tenure_segment,
         {yes('phone_service')} AS phone_service, trim(internet_service) AS internet_service,
         {yes('online_security')} AS online_security, {yes('tech_support')} AS tech_support,
         {yes('streaming_tv')} AS streaming_tv, {yes('streaming_movies')} AS streaming_movies,
         trim(contract) AS contract_type, {yes('paperless_billing')} AS paperless_billing,
         trim(payment_method) AS payment_method, monthly_charges,
         TRY_CAST(replace(total_charges, ' ', '') AS DOUBLE) AS total_charges,
         CASE WHEN monthly_charges < 30 THEN 'Low (<$30)' WHEN monthly_charges < 70 THEN 'Mid ($30-70)'
              ELSE 'High ($70+)' END AS revenue_segment,
         {yes('churn')} AS churn,
         round(monthly_charges * 100) * tenure / 100.0 AS clv,
         ((CASE WHEN trim(contract) = 'Month-to-month' THEN 40 ELSE 10 END)
          + (CASE WHEN tenure <= 6 THEN 30 WHEN tenure <= 12 THEN 20 ELSE 5 END)
          + (CASE WHEN monthly_charges > 70 THEN 20 ELSE 10 END)
          + (CASE WHEN trim(internet_service) = 'Fiber optic' THEN 10 ELSE 0 END))::DOUBLE AS churn_risk_score
  FROM subscriber_feed
),
silver_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_order_all(CUSTOMER_OUTPUT)}) AS _rn
    FROM cus_rows WHERE customer_id IS NOT NULL AND monthly_charges IS NOT NULL AND monthly_charges > 0
  ) WHERE _rn = 1
)"""

# Health score x 10^5 as an integer, from the rounded KPI columns.
HEALTH_UNITS = (
    "((10000 - round(avg_latency_ms * 100)) * 250 + round(avg_download_mbps * 100) * 35"
    " + (10000 - 10 * round(dropped_connection_rate_pct * 100)) * 200 + round(avg_network_quality_index * 100) * 200)"
)

NETWORK_KPIS_CTE = f"""
network_kpis AS (
  SELECT event_date, event_hour, location, network_type, carrier,
         {mean('download_mbps')} AS avg_download_mbps, {mean('upload_mbps')} AS avg_upload_mbps,
         max(download_mbps) AS max_download_mbps, min(download_mbps) AS min_download_mbps,
         {r2('stddev_samp(download_mbps)')} AS stddev_download_mbps,
         {mean('latency_ms')} AS avg_latency_ms,
         quantile_disc(latency_ms, 0.5) AS p50_latency_ms, quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
         quantile_disc(latency_ms, 0.99) AS p99_latency_ms,
         {mean('jitter_ms')} AS avg_jitter_ms, count(*) AS total_sessions,
         count(*) FILTER (WHERE dropped_connection) AS dropped_connections,
         {pct('count(*) FILTER (WHERE dropped_connection)', 'count(*)')} AS dropped_connection_rate_pct,
         {mean('data_usage_mb')} AS avg_data_usage_mb, {total('data_usage_mb')} AS total_data_usage_mb,
         {mean('network_quality_index')} AS avg_network_quality_index,
         {mean('video_quality_score')} AS avg_video_quality_score,
         {pct('count(*) FILTER (WHERE vonr_enabled_bool)', 'count(*)')} AS vonr_penetration_pct,
         count(DISTINCT device_model) AS unique_devices
  FROM silver_sessions
  GROUP BY event_date, event_hour, location, network_type, carrier
),
network_kpis_scored AS (
  SELECT *, {half_up(HEALTH_UNITS, 1000)} / 100.0 AS network_health_score
  FROM network_kpis
)"""

SIGNAL_QUALITY_CTE = f"""
signal_quality AS (
  SELECT event_date, event_hour, locality, network_type_clean,
         {mean('signal_strength_dbm')} AS avg_signal_strength_dbm,
         max(signal_strength_dbm) AS max_signal_strength_dbm, min(signal_strength_dbm) AS min_signal_strength_dbm,
         {mean('signal_quality_pct')} AS avg_signal_quality_pct, {mean('throughput_mbps')} AS avg_throughput_mbps,
         {mean('latency_ms')} AS avg_latency_ms, {mean('signal_score')} AS avg_signal_score,
         count(*) AS measurement_count,
         {pct("count(*) FILTER (WHERE signal_category = 'Excellent')", 'count(*)')} AS pct_excellent_signal,
         {pct("count(*) FILTER (WHERE signal_category = 'Good')", 'count(*)')} AS pct_good_signal,
         {pct("count(*) FILTER (WHERE signal_category = 'Fair')", 'count(*)')} AS pct_fair_signal,
         {pct("count(*) FILTER (WHERE signal_category = 'Poor')", 'count(*)')} AS pct_poor_signal,
         {mean('bb60c_dbm')} AS avg_bb60c_dbm, {mean('srsran_dbm')} AS avg_srsran_dbm,
         {mean('bladerfxa9_dbm')} AS avg_bladerfxa9_dbm
  FROM silver_signal
  GROUP BY event_date, event_hour, locality, network_type_clean
)"""

EXPERIENCE_CTE = f"""
customer_experience AS (
  SELECT contract_type, internet_service, tenure_segment, revenue_segment, gender,
         count(*) AS customer_count, {mean('monthly_charges')} AS avg_monthly_charges,
         {total('monthly_charges')} AS total_monthly_revenue, {mean('total_charges')} AS avg_total_charges,
         {mean('clv')} AS avg_clv, {total('clv')} AS total_clv, count(*) FILTER (WHERE churn) AS churned_customers,
         {pct('count(*) FILTER (WHERE churn)', 'count(*)')} AS churn_rate_pct,
         {pct('count(*) - count(*) FILTER (WHERE churn)', 'count(*)')} AS retention_rate_pct,
         {mean('tenure_months')} AS avg_tenure_months,
         {pct('count(*) FILTER (WHERE streaming_tv)', 'count(*)')} AS pct_streaming_tv,
         {pct('count(*) FILTER (WHERE tech_support)', 'count(*)')} AS pct_tech_support,
         {mean('churn_risk_score')} AS avg_churn_risk_score
  FROM silver_customers
  GROUP BY contract_type, internet_service, tenure_segment, revenue_segment, gender
)"""

COHORTS_CTE = f"""
cohorts_base AS (
  SELECT contract_type, internet_service, payment_method, tenure_segment,
         count(*) AS total_customers, count(*) FILTER (WHERE churn) AS churned,
         {mean('monthly_charges')} AS avg_monthly_charges, {mean('tenure_months')} AS avg_tenure_months,
         {mean('clv')} AS avg_clv, {pct('count(*) FILTER (WHERE churn)', 'count(*)')} AS churn_rate_pct,
         {mean('churn_risk_score')} AS avg_risk_score, count(*) FILTER (WHERE senior_citizen) AS senior_count,
         count(*) FILTER (WHERE partner) AS with_partner_count, count(*) FILTER (WHERE paperless_billing) AS paperless_count
  FROM silver_customers
  GROUP BY contract_type, internet_service, payment_method, tenure_segment
),
churn_cohorts AS (
  SELECT *, {risk_tier('churn_rate_pct')} AS churn_risk_tier FROM cohorts_base
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


NET = _with(SILVER_SESSIONS_CTE, NETWORK_KPIS_CTE)
SIG = _with(SILVER_SIGNAL_CTE, SIGNAL_QUALITY_CTE)
CX = _with(SILVER_CUSTOMERS_CTE, EXPERIENCE_CTE)
COH = _with(SILVER_CUSTOMERS_CTE, COHORTS_CTE)
RECENT = "event_date >= DATE '2025-05-31' - INTERVAL 30 DAY"

# ------------------------------------------------------------ network

HEALTH_RANKING_SQL = f"""{NET}
SELECT location, network_type, carrier, {mean('network_health_score')} AS avg_health_score,
       {mean('avg_network_quality_index')} AS avg_nqi, {mean('avg_download_mbps')} AS avg_download,
       {mean('avg_latency_ms')} AS avg_latency, {mean('dropped_connection_rate_pct')} AS avg_drop_rate
FROM network_kpis_scored GROUP BY location, network_type, carrier
ORDER BY avg_health_score DESC NULLS LAST, location ASC NULLS FIRST, network_type ASC NULLS FIRST,
         carrier ASC NULLS FIRST
LIMIT 20"""

NETWORK_HEADLINE_SQL = f"""{NET}
SELECT {mean('avg_download_mbps', 1)} AS overall_avg_download_mbps, {mean('avg_latency_ms', 1)} AS overall_avg_latency_ms,
       {mean('dropped_connection_rate_pct')} AS avg_dropped_conn_pct, {mean('avg_network_quality_index')} AS avg_nqi
FROM network_kpis"""

LATENCY_TIMELINE_SQL = f"""{NET}
SELECT event_date, event_hour, strftime(event_date, '%Y-%m-%d') || ' ' || lpad(event_hour::VARCHAR, 2, '0') || ':00'
         AS datetime_label, location, network_type, avg_latency_ms, p95_latency_ms, p99_latency_ms
FROM network_kpis WHERE {RECENT} ORDER BY event_date, event_hour, location"""

THROUGHPUT_TREND_SQL = f"""{NET}
SELECT event_date, network_type, {mean('avg_download_mbps')} AS avg_download_mbps,
       {mean('avg_upload_mbps')} AS avg_upload_mbps, max(max_download_mbps) AS peak_download_mbps,
       {mean('total_data_usage_mb')} AS avg_total_data_mb
FROM network_kpis WHERE {RECENT} GROUP BY event_date, network_type ORDER BY event_date, network_type"""

DROP_RATE_BY_LOCATION_SQL = f"""{NET}
SELECT location, network_type, carrier, {mean('dropped_connection_rate_pct')} AS avg_drop_rate_pct,
       sum(dropped_connections)::BIGINT AS total_drops, sum(total_sessions)::BIGINT AS total_sessions,
       {mean('avg_jitter_ms')} AS avg_jitter_ms
FROM network_kpis WHERE {RECENT} GROUP BY location, network_type, carrier ORDER BY avg_drop_rate_pct DESC"""

HOURLY_HEATMAP_SQL = f"""{NET}
SELECT event_hour AS hour_of_day, {mean('avg_latency_ms')} AS avg_latency_ms,
       {mean('avg_download_mbps')} AS avg_download_mbps, {mean('dropped_connection_rate_pct')} AS avg_drop_rate,
       sum(total_sessions)::BIGINT AS total_sessions, {mean('avg_network_quality_index')} AS avg_nqi
FROM network_kpis GROUP BY event_hour ORDER BY hour_of_day"""

CARRIER_COMPARISON_SQL = f"""{NET}
SELECT carrier, network_type, {mean('avg_download_mbps')} AS avg_download_mbps, {mean('avg_latency_ms')} AS avg_latency_ms,
       {mean('dropped_connection_rate_pct')} AS avg_drop_rate_pct, {mean('vonr_penetration_pct')} AS vonr_penetration_pct,
       {mean('avg_video_quality_score')} AS avg_video_quality, sum(total_sessions)::BIGINT AS total_sessions
FROM network_kpis WHERE {RECENT} GROUP BY carrier, network_type ORDER BY avg_download_mbps DESC"""

VONR_ADOPTION_SQL = f"""{NET}
SELECT event_date, network_type, {mean('vonr_penetration_pct')} AS vonr_penetration_pct,
       sum(total_sessions)::BIGINT AS total_sessions
FROM network_kpis WHERE network_type IN ('5G', '5G NSA') GROUP BY event_date, network_type ORDER BY event_date"""

NETWORK_SUMMARY_SQL = f"""{NET}
SELECT {mean('avg_download_mbps', 1)} AS fleet_avg_download_mbps, {mean('avg_latency_ms', 1)} AS fleet_avg_latency_ms,
       {mean('dropped_connection_rate_pct')} AS fleet_drop_rate_pct, {mean('avg_network_quality_index')} AS fleet_avg_nqi,
       sum(total_sessions)::BIGINT AS total_sessions, count(DISTINCT location) AS locations_monitored,
       count(DISTINCT carrier) AS carriers_tracked
FROM network_kpis WHERE {RECENT}"""

LATENCY_PERCENTILES_EXACT_SQL = f"""{_with(SILVER_SESSIONS_CTE)}
SELECT location, network_type, count(*) AS sessions, quantile_disc(latency_ms, 0.5) AS p50_latency_ms,
       quantile_disc(latency_ms, 0.95) AS p95_latency_ms, quantile_disc(latency_ms, 0.99) AS p99_latency_ms
FROM silver_sessions GROUP BY location, network_type"""


def _period_sql(start: str) -> str:
    return f"""{_with(SILVER_SESSIONS_CTE)}
SELECT {start} AS period_start, location, network_type, carrier,
       {mean('download_mbps')} AS avg_download_mbps, {mean('upload_mbps')} AS avg_upload_mbps,
       {mean('latency_ms')} AS avg_latency_ms, {mean('jitter_ms')} AS avg_jitter_ms, count(*) AS total_sessions,
       count(*) FILTER (WHERE dropped_connection) AS dropped_connections,
       {pct('count(*) FILTER (WHERE dropped_connection)', 'count(*)')} AS dropped_connection_rate_pct,
       {total('data_usage_mb')} AS total_data_usage_mb, {mean('network_quality_index')} AS avg_network_quality_index,
       {pct('count(*) FILTER (WHERE vonr_enabled_bool)', 'count(*)')} AS vonr_penetration_pct,
       count(DISTINCT device_model) AS unique_devices
FROM silver_sessions GROUP BY {start}, location, network_type, carrier"""


DAILY_NETWORK_KPIS_SQL = _period_sql("event_date")
MONTHLY_NETWORK_KPIS_SQL = _period_sql("CAST(date_trunc('month', event_date) AS DATE)")

DAYPART_PERFORMANCE_SQL = f"""{_with(SILVER_SESSIONS_CTE)}
SELECT daypart, count(*) AS sessions, {mean('latency_ms')} AS avg_latency_ms,
       {pct('count(*) FILTER (WHERE dropped_connection)', 'count(*)')} AS drop_rate_pct,
       {mean('network_quality_index')} AS avg_network_quality_index
FROM (SELECT *, CASE WHEN event_hour BETWEEN 0 AND 5 THEN 'night' WHEN event_hour BETWEEN 6 AND 11 THEN 'morning'
                     WHEN event_hour BETWEEN 12 AND 16 THEN 'afternoon' WHEN event_hour BETWEEN 17 AND 20 THEN 'evening_peak'
                     ELSE 'late_evening' END AS daypart FROM silver_sessions)
GROUP BY daypart"""

GENERATION_COMPARISON_SQL = f"""{_with(SILVER_SESSIONS_CTE)}
SELECT network_family, count(*) AS sessions, {mean('download_mbps')} AS avg_download_mbps,
       {mean('latency_ms')} AS avg_latency_ms, {pct('count(*) FILTER (WHERE dropped_connection)', 'count(*)')} AS drop_rate_pct,
       {mean('network_quality_index')} AS avg_network_quality_index
FROM (SELECT *, {family('network_type')} AS network_family FROM silver_sessions)
WHERE network_family IN ('5G', '4G/LTE') GROUP BY network_family"""

LATENCY_BY_LOCATION_SQL = f"""{NET}
SELECT location, sum({_hundredths('avg_latency_ms')}) / 100.0 / count(avg_latency_ms) AS avg_latency,
       count(*) AS hour_rows
FROM network_kpis GROUP BY location"""

# ------------------------------------------------------------- signal

SIGNAL_VS_THROUGHPUT_SQL = f"""{SIG}
SELECT locality AS location, network_type_clean AS network_type, avg_signal_strength_dbm AS signal_strength_dbm,
       avg_throughput_mbps AS throughput_mbps, avg_latency_ms, measurement_count,
       {category('avg_signal_strength_dbm')} AS signal_category
FROM signal_quality ORDER BY signal_strength_dbm DESC"""

SIGNAL_DISTRIBUTION_SQL = f"""{SIG}
SELECT locality AS location, network_type_clean AS network_type, pct_excellent_signal, pct_good_signal,
       pct_fair_signal, pct_poor_signal, avg_signal_score, measurement_count
FROM signal_quality ORDER BY avg_signal_score DESC"""

SIGNAL_TREND_SQL = f"""{SIG}
SELECT event_date, network_type_clean AS network_type, {mean('avg_signal_strength_dbm')} AS avg_signal_dbm,
       {mean('avg_signal_score')} AS avg_signal_score, {mean('pct_excellent_signal + pct_good_signal')} AS pct_acceptable_signal,
       sum(measurement_count)::BIGINT AS total_measurements
FROM signal_quality GROUP BY event_date, network_type_clean ORDER BY event_date, network_type"""

THROUGHPUT_BY_SIGNAL_BAND_SQL = f"""{SIG}
SELECT {category('avg_signal_strength_dbm', ('Excellent (>-80dBm)', 'Good (-80 to -90dBm)', 'Fair (-90 to -100dBm)', 'Poor (<-100dBm)'))}
         AS signal_category,
       {mean('avg_throughput_mbps')} AS avg_throughput_mbps, {mean('avg_latency_ms')} AS avg_latency_ms,
       count(*) AS location_count, sum(measurement_count)::BIGINT AS total_samples
FROM signal_quality GROUP BY 1 ORDER BY avg_throughput_mbps DESC"""

INSTRUMENT_COMPARISON_SQL = f"""{SIG}
SELECT locality AS location, network_type_clean AS network_type, avg_signal_strength_dbm AS composite_signal,
       avg_bb60c_dbm, avg_srsran_dbm, avg_bladerfxa9_dbm, abs(avg_bb60c_dbm - avg_srsran_dbm) AS delta_bb60c_srsran
FROM signal_quality
WHERE avg_bb60c_dbm IS NOT NULL AND avg_srsran_dbm IS NOT NULL AND avg_bb60c_dbm <> 0 AND avg_srsran_dbm <> 0
ORDER BY delta_bb60c_srsran DESC"""

SIGNAL_SUMMARY_SQL = f"""{SIG}
SELECT {mean('avg_signal_strength_dbm', 1)} AS fleet_avg_signal_dbm, {mean('avg_signal_score', 1)} AS fleet_avg_signal_score,
       {mean('pct_excellent_signal + pct_good_signal', 1)} AS pct_good_or_better, {mean('pct_poor_signal')} AS pct_poor_signal,
       sum(measurement_count)::BIGINT AS total_measurements, count(DISTINCT locality) AS unique_locations
FROM signal_quality"""

# ----------------------------------------------------------- customer

OVERALL_CHURN_RATE_SQL = f"""{_with(SILVER_CUSTOMERS_CTE)}
SELECT count(*) AS customers, count(*) FILTER (WHERE churn) AS churned, {pct('count(*) FILTER (WHERE churn)', 'count(*)')} AS churn_rate_pct
FROM silver_customers"""

CHURN_BY_CONTRACT_SQL = f"""{CX}
SELECT contract_type, sum(customer_count)::BIGINT AS total_customers, sum(churned_customers)::BIGINT AS churned,
       {mean('churn_rate_pct')} AS churn_rate_pct, {mean('retention_rate_pct')} AS retention_rate_pct,
       {mean('avg_monthly_charges')} AS arpu, {mean('avg_clv')} AS avg_clv
FROM customer_experience GROUP BY contract_type ORDER BY churn_rate_pct DESC"""

CHURN_BY_REVENUE_BAND_SQL = f"""{CX}
SELECT revenue_segment, sum(customer_count)::BIGINT AS total_customers, sum(churned_customers)::BIGINT AS churned,
       {mean('churn_rate_pct')} AS churn_rate_pct, {mean('avg_monthly_charges')} AS avg_monthly_charges,
       {mean('avg_clv')} AS avg_clv, {mean('avg_churn_risk_score')} AS avg_risk_score
FROM customer_experience GROUP BY revenue_segment ORDER BY avg_monthly_charges"""

CLV_BY_TENURE_SQL = f"""{CX}
SELECT tenure_segment, contract_type, sum(customer_count)::BIGINT AS total_customers, {mean('avg_clv')} AS avg_clv,
       {total('total_clv')} AS total_clv, {mean('avg_monthly_charges')} AS arpu, {mean('churn_rate_pct')} AS churn_rate_pct
FROM customer_experience GROUP BY tenure_segment, contract_type ORDER BY avg_clv DESC"""

CHURN_BY_INTERNET_SERVICE_SQL = f"""{CX}
SELECT internet_service, sum(customer_count)::BIGINT AS total_customers, sum(churned_customers)::BIGINT AS churned,
       {mean('churn_rate_pct')} AS churn_rate_pct, {mean('avg_monthly_charges')} AS arpu,
       {mean('pct_streaming_tv')} AS pct_streaming_tv, {mean('pct_tech_support')} AS pct_with_tech_support
FROM customer_experience GROUP BY internet_service ORDER BY churn_rate_pct DESC"""

CHURN_HEADLINE_SQL = f"""{COH}
SELECT {pct('sum(churned)', 'sum(total_customers)')} AS overall_churn_rate_pct,
       {mean('avg_monthly_charges')} AS overall_arpu, {mean('avg_clv')} AS overall_avg_clv
FROM churn_cohorts"""

RISK_TIER_DISTRIBUTION_SQL = f"""{COH}
SELECT churn_risk_tier, count(*) AS cohort_count, sum(total_customers)::BIGINT AS total_customers,
       {mean('churn_rate_pct')} AS actual_churn_rate_pct, {mean('avg_monthly_charges')} AS avg_monthly_charges,
       floor((2 * sum(total_customers) * sum({_hundredths('avg_monthly_charges')}) + count(avg_monthly_charges))
             / (2 * count(avg_monthly_charges))) / 100.0 AS monthly_revenue_at_risk
FROM churn_cohorts GROUP BY churn_risk_tier ORDER BY actual_churn_rate_pct DESC"""

REVENUE_AT_RISK_SQL = f"""{COH}
SELECT contract_type, internet_service, tenure_segment, total_customers, churned, churn_rate_pct,
       floor((2 * total_customers * round(avg_monthly_charges * 100) * round(churn_rate_pct * 100) + 10000) / 20000)
         / 100.0 AS monthly_revenue_at_risk, avg_clv, churn_risk_tier
FROM churn_cohorts
ORDER BY monthly_revenue_at_risk DESC NULLS LAST, contract_type ASC NULLS FIRST, internet_service ASC NULLS FIRST,
         payment_method ASC NULLS FIRST, tenure_segment ASC NULLS FIRST
LIMIT 20"""

CUSTOMER_SUMMARY_SQL = f"""{COH}
SELECT sum(total_customers)::BIGINT AS total_customers, sum(churned)::BIGINT AS total_churned,
       {pct('sum(churned)', 'sum(total_customers)')} AS overall_churn_rate_pct,
       {pct('sum(total_customers) - sum(churned)', 'sum(total_customers)')} AS retention_rate_pct,
       {mean('avg_monthly_charges')} AS fleet_arpu, {mean('avg_clv')} AS fleet_avg_clv,
       sum(total_customers * round(avg_monthly_charges * 100)) / 100.0 AS total_monthly_revenue
FROM churn_cohorts"""

CRITICAL_COHORTS_SQL = f"""{_with(SILVER_CUSTOMERS_CTE)}
SELECT payment_method, tech_support, customers, churned, churn_rate_pct, avg_monthly_charges,
       {risk_tier('churn_rate_pct')} AS churn_risk_tier
FROM (SELECT payment_method, tech_support, count(*) AS customers, count(*) FILTER (WHERE churn) AS churned,
             {pct('count(*) FILTER (WHERE churn)', 'count(*)')} AS churn_rate_pct, {mean('monthly_charges')} AS avg_monthly_charges
      FROM silver_customers GROUP BY payment_method, tech_support)"""

SIGNAL_VS_DROPS_SQL = f"""{_with(SILVER_SESSIONS_CTE, SILVER_SIGNAL_CTE)}
SELECT s.location, s.network_family, s.measurements, {pct('s.poor', 's.measurements')} AS poor_signal_pct,
       n.sessions, {pct('n.drops', 'n.sessions')} AS drop_rate_pct, s.poor * 100 > s.measurements * 30 AS high_poor_signal
FROM (SELECT locality AS location, network_type_clean AS network_family, count(*) AS measurements,
             count(*) FILTER (WHERE signal_category = 'Poor') AS poor FROM silver_signal GROUP BY 1, 2) s
JOIN (SELECT location, {family('network_type')} AS network_family, count(*) AS sessions,
             count(*) FILTER (WHERE dropped_connection) AS drops FROM silver_sessions GROUP BY 1, 2) n
  ON s.location = n.location AND s.network_family = n.network_family"""

REGION_KPIS_SQL = f"""{_with(SILVER_SESSIONS_CTE)}
SELECT s.event_date, r.region, {family('s.network_type')} AS network_family, count(*) AS sessions,
       count(DISTINCT s.location) AS locations, {mean('s.latency_ms')} AS avg_latency_ms,
       {mean('s.download_mbps')} AS avg_download_mbps, {pct(cnt('s.dropped_connection'), 'count(*)')} AS drop_rate_pct
FROM silver_sessions s LEFT JOIN (SELECT DISTINCT ON (location) location, region FROM site_registry) r
  ON s.location = r.location
GROUP BY 1, 2, 3"""

LATE_ARRIVALS_SQL = f"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(record_time, '{TIME_PATTERN}')
              THEN try_strptime(record_time, '%Y-%m-%d %H:%M:%S.%f') END AS ts
  FROM session_records
)
SELECT CAST(timezone('UTC', file_time) AS DATE) AS landing_date, count(*) AS rows_landed,
       count(DISTINCT source_file) AS files,
       {cnt("ts IS NOT NULL AND epoch_us(timezone('UTC', file_time)) - epoch_us(ts) > 86400000000::BIGINT")} AS late_rows,
       {pct(cnt("ts IS NOT NULL AND epoch_us(timezone('UTC', file_time)) - epoch_us(ts) > 86400000000::BIGINT"), 'count(*)')} AS late_pct,
       {cnt("ends_with(source_file, '_resend.csv')")} AS resent_rows, {cnt('ts IS NULL')} AS unparsed_rows
FROM parsed GROUP BY 1"""

STAR_DAILY_SIGNAL_SQL = f"""{_with(SILVER_SIGNAL_CTE)}
SELECT event_date AS date_actual, network_type_clean AS network_type,
       {mean('signal_strength_dbm')} AS avg_signal_strength_dbm, {mean('signal_score')} AS avg_signal_score,
       {pct(cnt("signal_category = 'Poor'"), 'count(*)')} AS pct_poor_signal, count(*) AS measurement_count
FROM silver_signal WHERE year(event_date) = 2025
GROUP BY 1, 2 ORDER BY 1, 2"""

QUERIES: dict[str, str] = {
    "star_daily_signal": STAR_DAILY_SIGNAL_SQL,
    "region_kpis": REGION_KPIS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "health_ranking": HEALTH_RANKING_SQL,
    "network_headline": NETWORK_HEADLINE_SQL,
    "latency_timeline": LATENCY_TIMELINE_SQL,
    "throughput_trend": THROUGHPUT_TREND_SQL,
    "drop_rate_by_location": DROP_RATE_BY_LOCATION_SQL,
    "hourly_heatmap": HOURLY_HEATMAP_SQL,
    "carrier_comparison": CARRIER_COMPARISON_SQL,
    "vonr_adoption": VONR_ADOPTION_SQL,
    "network_summary": NETWORK_SUMMARY_SQL,
    "latency_by_location": LATENCY_BY_LOCATION_SQL,
    "latency_percentiles_exact": LATENCY_PERCENTILES_EXACT_SQL,
    "daily_network_kpis": DAILY_NETWORK_KPIS_SQL,
    "monthly_network_kpis": MONTHLY_NETWORK_KPIS_SQL,
    "daypart_performance": DAYPART_PERFORMANCE_SQL,
    "generation_comparison": GENERATION_COMPARISON_SQL,
    "signal_vs_throughput": SIGNAL_VS_THROUGHPUT_SQL,
    "signal_distribution": SIGNAL_DISTRIBUTION_SQL,
    "signal_trend": SIGNAL_TREND_SQL,
    "throughput_by_signal_band": THROUGHPUT_BY_SIGNAL_BAND_SQL,
    "instrument_comparison": INSTRUMENT_COMPARISON_SQL,
    "signal_summary": SIGNAL_SUMMARY_SQL,
    "overall_churn_rate": OVERALL_CHURN_RATE_SQL,
    "churn_by_contract": CHURN_BY_CONTRACT_SQL,
    "churn_by_revenue_band": CHURN_BY_REVENUE_BAND_SQL,
    "clv_by_tenure": CLV_BY_TENURE_SQL,
    "churn_by_internet_service": CHURN_BY_INTERNET_SERVICE_SQL,
    "churn_headline": CHURN_HEADLINE_SQL,
    "risk_tier_distribution": RISK_TIER_DISTRIBUTION_SQL,
    "revenue_at_risk": REVENUE_AT_RISK_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "critical_cohorts": CRITICAL_COHORTS_SQL,
    "signal_vs_drops": SIGNAL_VS_DROPS_SQL,
}
