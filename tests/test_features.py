"""Column functions on small hand-built rows, boundary values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from netpulse.functions import features as fx
from netpulse.operators import cleaning


def column(spark, values, kind, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_signal_category_bands(spark):
    got = column(spark, [-75.0, -80.0, -80.01, -90.0, -100.0, -100.01, -105.0, -130.0, None], "double", fx.signal_category)
    assert got == ["Excellent", "Excellent", "Good", "Good", "Fair", "Poor", "Poor", "Poor", "Poor"]


def test_network_family(spark):
    got = column(spark, ["lte", "5g sa", "5G NSA", "4G", " 4G", "3g", "WiFi", None], "string", fx.network_family)
    assert got == ["4G/LTE", "5G", "5G", "4G/LTE", " 4G", "3G", "WiFi", None]


def test_signal_score_not_clamped(spark):
    got = column(spark, [-140.0, -90.0, -40.0, -150.0, -89.995], "double", fx.signal_score)
    assert got == [0.0, 50.0, 100.0, -10.0, 50.01]


def test_performance_tier(spark):
    got = column(spark, [600.0, 500.0, 499.99, 100.0, 25.0, 24.99, None], "double", fx.performance_tier)
    assert got == ["Ultra", "Ultra", "High", "High", "Medium", "Low", "Low"]


def test_parse_flag(spark):
    got = column(spark, ["True", "False", " true ", "1", "0", "YES", "n", "unknown", "", None], "string", fx.parse_flag)
    assert got == [True, False, True, True, False, True, False, None, None, None]


def test_yes_flag(spark):
    got = column(spark, ["Yes", "No", "yes", "No internet service", None], "string", fx.yes_flag)
    assert got == [True, False, True, False, False]


def test_parse_event_time_is_strict(spark):
    got = column(
        spark,
        ["2025-03-08 11:22:51.119005", "2025-03-08 11:22:51", "2025-03-08 11:22:51.1", "N/A", "", None],
        "string",
        fx.parse_event_time,
    )
    assert got[0] is not None and got[0].microsecond == 119005
    assert got[1:] == [None, None, None, None, None]


def test_utc_parts(spark):
    df = spark.createDataFrame([("2025-03-08 23:59:59.999999",)], "t string")
    row = df.select(
        fx.utc_date(fx.parse_event_time("t")).alias("d"), fx.utc_hour(fx.parse_event_time("t")).alias("h")
    ).first()
    assert str(row.d) == "2025-03-08" and row.h == 23


def test_network_quality_index(spark):
    df = spark.createDataFrame(
        [(20.0, 500.0, 2.0), (155.0, 50.0, 21.0), (20.0, None, 2.0), (20.0, float("nan"), 2.0)],
        "lat double, down double, jit double",
    )
    got = [r[0] for r in df.select(fx.network_quality_index("lat", "down", "jit")).collect()]
    assert got[:3] == [46.4, -17.8, None]
    assert math.isnan(got[3])


def test_customer_bands_and_scores(spark):
    assert column(spark, [3, 6, 7, 24, 25, 48, 49, None], "int", fx.tenure_segment) == [
        "New (0-6m)", "New (0-6m)", "Growing (7-24m)", "Growing (7-24m)", "Established (25-48m)",
        "Established (25-48m)", "Loyal (48m+)", "Loyal (48m+)",
    ]
    assert column(spark, [29.99, 30.0, 69.99, 70.0], "double", fx.revenue_segment) == [
        "Low (<$30)", "Mid ($30-70)", "Mid ($30-70)", "High ($70+)",
    ]
    assert column(spark, [50.0, 30.0, 15.0, 14.99], "double", fx.churn_risk_tier) == ["Critical", "High", "Medium", "Low"]
    df = spark.createDataFrame(
        [("Month-to-month", 6, 70.01, "Fiber optic"), ("Two year", 13, 70.0, "DSL"), (None, None, None, None)],
        "c string, t int, m double, i string",
    )
    assert [r[0] for r in df.select(fx.churn_risk_score("c", "t", "m", "i")).collect()] == [100.0, 25.0, 25.0]


def test_lifetime_value_and_amounts(spark):
    df = spark.createDataFrame([(50.0, 12), (100.0, 6), (25.0, 24), (1.005, 1)], "m double, t int")
    assert [r[0] for r in df.select(fx.lifetime_value("m", "t")).collect()] == [600.0, 600.0, 600.0, 1.01]
    assert column(spark, ["1234.56", " ", "789.00", " 1 234.5 ", "abc", None], "string", fx.parse_amount) == [
        1234.56, None, 789.0, 1234.5, None, None,
    ]


def test_health_score(spark):
    df = spark.createDataFrame([(20.0, 500.0, 5.0, 46.4)], "l double, d double, r double, n double")
    assert df.select(fx.network_health_score("l", "d", "r", "n")).first()[0] == 56.78


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(fx.surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]


def test_first_per_key_keeps_smallest_row(spark):
    df = spark.createDataFrame(
        [("10:00", "A", "d1", 5.0), ("10:00", "A", "d1", 3.0), ("11:00", "A", "d1", 1.0), (None, "A", "d1", None), (None, "A", "d1", 2.0)],
        "ts string, loc string, dev string, v double",
    )
    got = {tuple(r) for r in cleaning.first_per_key(df, ["ts", "loc", "dev"]).collect()}
    assert got == {("10:00", "A", "d1", 3.0), ("11:00", "A", "d1", 1.0), (None, "A", "d1", None)}


@pytest.mark.parametrize(
    "part,whole,expected",
    [(1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (0, 5, 0.0), (5, 5, 100.0), (0, 0, 0.0), (1, 200000, 0.0), (1, 20000, 0.01)],
)
def test_exact_percentages(spark, part, whole, expected):
    from netpulse.numeric import pct_r

    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(pct_r("p", "w")).first()[0] == expected


def test_exact_mean_rounds_half_up(spark):
    from netpulse.numeric import mean_r

    df = spark.createDataFrame([(1.125,), (1.135,), (None,)], "x double")
    assert df.agg(mean_r("x")).first()[0] == 1.13
    df = spark.createDataFrame([(-1.125,), (-1.135,)], "x double")
    assert df.agg(mean_r("x")).first()[0] == -1.13
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert math.isnan(df.agg(mean_r("x")).first()[0])


def test_first_per_key_with_one_hot_key(spark):
    # One key carries most rows: the aggregate keeps exactly one, the smallest.
    rows = [("hot", float(i % 997), f"r{i}") for i in range(20000)] + [("cold", 1.0, "a"), ("cold", 0.5, "b")]
    df = spark.createDataFrame(rows, "k string, v double, tag string").repartition(8)
    got = {r.k: (r.v, r.tag) for r in cleaning.first_per_key(df, ["k"]).collect()}
    assert got == {"hot": (0.0, "r0"), "cold": (0.5, "b")}
