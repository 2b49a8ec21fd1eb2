"""Declared schemas of the raw feeds, the stream and the layer tables.

Raw feeds are read with these schemas and never inferred: every field is
nullable and text stays text until the silver jobs parse it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    """Build a nullable schema from ``"name type, ..."`` text."""
    types = {
        "string": StringType(),
        "double": DoubleType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "boolean": BooleanType(),
        "timestamp": TimestampType(),
        "date": DateType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


SESSION_RECORDS = _schema(
    "record_time string, location string, signal_strength_dbm double, "
    "download_speed_mbps double, upload_speed_mbps double, latency_ms double, "
    "jitter_ms double, network_type string, device_model string, carrier string, "
    "band string, battery_level_pct double, temperature_c double, "
    "connected_duration_min double, handover_count int, data_usage_mb double, "
    "video_streaming_quality int, vonr_enabled string, network_congestion_level string, "
    "ping_ms double, dropped_connection string, source_file string, file_time timestamp"
)

SIGNAL_READINGS = _schema(
    "reading_time string, locality string, latitude double, longitude double, "
    "signal_strength_dbm double, signal_quality_pct double, data_throughput_mbps double, "
    "latency_ms double, network_type string, bb60c_dbm double, srsran_dbm double, "
    "bladerfxa9_dbm double, source_file string, file_time timestamp"
)

SUBSCRIBER_FEED = _schema(
    "customer_id string, gender string, senior_citizen int, partner string, "
    "dependents string, tenure int, phone_service string, multiple_lines string, "
    "internet_service string, online_security string, online_backup string, "
    "device_protection string, tech_support string, streaming_tv string, "
    "streaming_movies string, contract string, paperless_billing string, "
    "payment_method string, monthly_charges double, total_charges string, "
    "churn string, source_file string"
)

SUBSCRIBER_UPDATES = _schema(
    "customer_id string, contract_type string, monthly_charges double, churn boolean, "
    "update_source string, batch_no int, received_at timestamp"
)

SESSION_EVENTS = _schema(
    "event_id bigint, event_timestamp timestamp, location string, network_type string, "
    "carrier string, device_model string, congestion_level string, band string, "
    "signal_strength_dbm double, download_mbps double, upload_mbps double, "
    "latency_ms double, jitter_ms double, ping_ms double, dropped_connection boolean, "
    "vonr_enabled boolean, battery_pct double, temperature_c double, "
    "connected_duration_min double, handover_count int, data_usage_mb double, "
    "video_quality_score int, _source string, arrived_at timestamp"
)

SITE_REGISTRY = _schema(
    "location string, city string, region string, latitude double, longitude double, "
    "site_type string, opened_on date"
)

LINEAGE = _schema(
    "_ingestion_timestamp timestamp, _source_file string, _batch_id string, _layer string"
)


def with_lineage(schema: StructType) -> StructType:
    """A raw schema followed by the four bronze lineage columns."""
    return StructType(list(schema.fields) + list(LINEAGE.fields))


BRONZE_SESSIONS = with_lineage(SESSION_RECORDS)
BRONZE_SIGNAL = with_lineage(SIGNAL_READINGS)
BRONZE_SUBSCRIBERS = with_lineage(SUBSCRIBER_FEED)

SILVER_SESSIONS = _schema(
    "event_timestamp timestamp, location string, signal_strength_dbm double, "
    "download_mbps double, upload_mbps double, latency_ms double, jitter_ms double, "
    "network_type string, device_model string, carrier string, band string, "
    "battery_pct double, temperature_c double, connected_duration_min double, "
    "handover_count int, data_usage_mb double, video_quality_score int, "
    "vonr_enabled_bool boolean, congestion_level string, ping_ms double, "
    "dropped_connection boolean, event_date date, event_hour int, "
    "total_throughput_mbps double, network_quality_index double, performance_tier string, "
    "_ingestion_timestamp timestamp, _batch_id string, _silver_timestamp timestamp"
)

SILVER_SIGNAL = _schema(
    "event_timestamp timestamp, locality string, latitude double, longitude double, "
    "signal_strength_dbm double, signal_quality_pct double, throughput_mbps double, "
    "latency_ms double, network_type string, bb60c_dbm double, srsran_dbm double, "
    "bladerfxa9_dbm double, event_date date, event_hour int, event_month int, "
    "event_year int, network_type_clean string, signal_category string, "
    "signal_score double, _ingestion_timestamp timestamp, _batch_id string, "
    "_silver_timestamp timestamp"
)

SILVER_CUSTOMER = _schema(
    "customer_id string, gender string, senior_citizen boolean, partner boolean, "
    "dependents boolean, tenure_months int, tenure_segment string, phone_service boolean, "
    "internet_service string, online_security boolean, tech_support boolean, "
    "streaming_tv boolean, streaming_movies boolean, contract_type string, "
    "paperless_billing boolean, payment_method string, monthly_charges double, "
    "total_charges double, revenue_segment string, churn boolean, clv double, "
    "churn_risk_score double, _ingestion_timestamp timestamp, _batch_id string, "
    "_silver_timestamp timestamp"
)

QUALITY_LOG = _schema(
    "table_name string, check_name string, column_name string, passed double, "
    "failed double, total double, pass_rate double, status string, details string, "
    "run_timestamp timestamp"
)
