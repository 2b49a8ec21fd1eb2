"""Small-cell plan against a plain greedy search."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from netpulse import jobs
from netpulse.operators import cell_plan

from .conftest import data_dir
from .test_coverage import km


def greedy(points, radius, cells):
    """(row, column, newly reached) of each pick, trying every place nearby."""
    reach = defaultdict(set)
    for i, (lat, lon) in enumerate(points):
        up = math.ceil(radius / 111.19 * 1000) + 1
        for r in range(max(-90000, math.floor(lat * 1000) - up), min(89999, math.floor(lat * 1000) + up) + 1):
            wide = min(180000, math.ceil(up / max(1e-9, math.cos(math.radians((2 * r + 1) / 2000)) * 0.99)) + 1)
            for c in range(math.floor(lon * 1000) - wide, math.floor(lon * 1000) + wide):
                c = (c + 180000) % 360000 - 180000
                if km((lat, lon), ((2 * r + 1) / 2000, (2 * c + 1) / 2000)) <= radius:
                    reach[r, c].add(i)
    left, picks = set(range(len(points))), []
    while left and len(picks) < cells:
        best = min(reach, key=lambda p: (-len(reach[p] & left), p))
        if not reach[best] & left:
            break
        picks.append((*best, len(reach[best] & left)))
        left -= reach[best]
    return picks


def as_places(picks):
    return [(round((2 * r + 1) / 2000, 4), round((2 * c + 1) / 2000, 4), n) for r, c, n in picks]


@pytest.mark.parametrize("centre", [(46.0, -109.9), (0.0005, 179.9998), (-89.3, 10.0)])
def test_plan_of_scattered_points(spark, centre):
    rng = random.Random(4)
    points = [(centre[0] + rng.gauss(0, 0.006), (centre[1] + rng.gauss(0, 0.006) + 180) % 360 - 180) for _ in range(150)]
    points += points[:10]
    odd = [(None, 1.0), (float("nan"), 1.0), (0.0, 0.0), (91.0, 0.0)]
    rows = [(*p, "Poor") for p in points + odd] + [(*centre, "Good")] * 50
    signal = spark.createDataFrame(rows, "latitude double, longitude double, signal_category string")
    got = cell_plan.small_cell_plan(signal, cells=6).collect()
    want = as_places(greedy(points, 0.5, 6))
    assert [(float(r.latitude), float(r.longitude), r.newly_reached) for r in got] == want
    assert abs(got[-1].reached_pct - 100 * sum(n for *_, n in want) / len(points)) <= 0.005


def test_no_poor_signal(spark):
    assert cell_plan.small_cell_plan(spark.createDataFrame([], "latitude double, longitude double, signal_category string")).count() == 0


def test_plan_of_the_signal_feed(spark):
    folder = data_dir("sf0.001")
    rows = jobs.Layers(spark, folder).silver_signal().where("signal_category = 'Poor'").collect()
    points = [(r.latitude, r.longitude) for r in rows if r.latitude is not None and r.longitude is not None and (r.latitude, r.longitude) != (0, 0)]
    got = jobs.small_cell_plan(spark, folder).collect()
    assert [(float(r.latitude), float(r.longitude), r.newly_reached) for r in got] == as_places(greedy(points, 0.5, 20))
    assert [r.pick_no for r in got] == list(range(1, len(got) + 1))
