"""Reusable aggregate and filter operators on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from netpulse.operators import cleaning, kpis


def test_measure_summary_one_row_has_no_deviation(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), ("b", None)], "k string, x double")
    got = {r.k: r for r in kpis.measure_summary(df, ["k"], "x").collect()}
    assert (got["a"].avg_x, got["a"].max_x, got["a"].min_x, got["a"].sum_x) == (1.5, 2.0, 1.0, 3.0)
    assert got["a"].stddev_x == 0.71 and got["b"].stddev_x is None


def test_conditional_rate_counts_null_in_denominator(spark):
    df = spark.createDataFrame([("a", True), ("a", False), ("a", None)], "k string, f boolean")
    row = kpis.conditional_rate(df, ["k"], F.col("f"), "flagged").first()
    assert (row.flagged, row.flagged_pct) == (1, 33.33)


def test_category_shares_sum_to_100(spark):
    df = spark.createDataFrame([("a", "Good"), ("a", "Poor"), ("a", "Poor")], "k string, c string")
    row = kpis.category_shares(df, ["k"], "c", ["Good", "Poor"]).first()
    assert (row.pct_good, row.pct_poor) == (33.33, 66.67)
    assert kpis.distinct_count(df, ["k"], "c").first().distinct_c == 2


def test_keep_in_range(spark):
    df = spark.createDataFrame([(-75.0,), (-150.0,), (-30.0,), (-100.0,), (None,), (float("nan"),)], "s double")
    assert sorted(r.s for r in cleaning.keep_in_range(df, {"s": (-140, -40)}).collect()) == [-100.0, -75.0]
    assert cleaning.require_columns(df, ["s"]).count() == 5
