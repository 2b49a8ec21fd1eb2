"""Versioned customer table: batch upserts against a sequential replay,
as-of reads, history, diffs and the type-2 dimension."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.sources.schemas import SILVER_CUSTOMER, SUBSCRIBER_UPDATES

from .conftest import data_dir

UTC = dt.timezone.utc


def as_dicts(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def _same(a, b):
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _small(spark):
    base = spark.createDataFrame(
        [("A", "male", 50.0, "One year", False), ("B", "female", 20.0, "Two year", True)],
        "customer_id string, gender string, monthly_charges double, contract_type string, churn boolean",
    )
    for f in SILVER_CUSTOMER.fields:
        if f.name not in base.columns:
            base = base.withColumn(f.name, F.lit(None).cast(f.dataType))
    def t(day, hour):
        return dt.datetime(2025, 5, day, hour, tzinfo=UTC)

    updates = spark.createDataFrame(
        [
            ("A", "Month-to-month", 70.0, True, "made-up note", 1, t(1, 3)),
            ("C", None, 30.0, None, "made-up note", 1, t(1, 4)),  # a new customer
            ("A", None, None, False, "made-up note", 2, t(2, 5)),  # NULL stores NULL
            ("C ", "One year", 31.0, False, "made-up note", 2, t(2, 6)),  # different exact id
            ("C", "Two year", 32.0, True, "made-up note", 3, t(3, 1)),
        ],
        SUBSCRIBER_UPDATES,
    )
    return base.select(*SILVER_CUSTOMER.fieldNames()), updates


def test_scd2_one_current_row_per_customer(spark):
    folder = data_dir("sf0.01")
    dim = jobs.customer_history_scd2(spark, folder)
    per_id = dim.groupBy("customer_id").agg(F.count_if("is_current").alias("cur")).filter("cur != 1")
    assert per_id.count() == 0
    assert dim.select("customer_key").distinct().count() == dim.count()
    latest = jobs.subscribers_as_of(spark, folder)
    assert dim.select("customer_id").distinct().count() == latest.count()


def test_usage_fact_keys_exist(spark):
    folder = data_dir("sf0.01")
    fact = jobs.usage_fact(spark, folder)
    assert fact.filter(F.col("customer_key").isNull()).count() == 0
    assert fact.select("customer_id").distinct().count() == fact.count()
    assert {r.time_key for r in fact.select("time_key").distinct().collect()} == {2025053100}


def test_a_moment_selects_the_last_complete_batch(spark):
    folder = data_dir("sf0.01")
    loads = {r.version: r.loaded_at for r in jobs.load_history(spark, folder, 100).collect()}
    moment = loads[15].astimezone(UTC)
    for at, version in [(moment, 15), (moment - dt.timedelta(microseconds=1), 14), (loads[16].astimezone(UTC) - dt.timedelta(seconds=1), 15)]:
        got = jobs.subscribers_at_moment(spark, folder, at)
        assert {(r.version, r.loaded_at) for r in got.select("version", "loaded_at").distinct().collect()} == {(version, loads[version])}
        assert got.count() == jobs.subscribers_as_of(spark, folder, version).count()
    with pytest.raises(ValueError):
        jobs.subscribers_at_moment(spark, folder, dt.datetime(2025, 4, 1, tzinfo=UTC))
