"""Sums and means of values that a short decimal cannot hold."""

from __future__ import annotations

import math

import pytest

from netpulse.numeric import mean_exact, mean_r, sum_r


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([1.125, 1.135], 2.26, 1.13),
        ([1.0, 3e12], 3000000000001.0, 1500000000000.5),
        ([math.inf, 1.0], math.inf, math.inf),
        ([0.12345678, 0.12345678], 0.25, 0.12),
        ([None, 2.0], 2.0, 2.0),
        ([None, None], None, None),
    ],
)
def test_every_value_counts(spark, values, total, mean):
    row = spark.createDataFrame([(v,) for v in values], "v double").agg(sum_r("v"), mean_r("v"), mean_exact("v")).first()
    assert (row[0], row[1]) == (total, mean)
    if values[0] == 0.12345678:
        assert row[2] == 0.12345678
