"""Coverage squares and nearest sites against every pair."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import ROUND_FLOOR, Decimal

import pytest

from netpulse import jobs
from netpulse.operators import coverage
from netpulse.sources import feeds

from .conftest import data_dir


def km(a, b):
    la, lb, d = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(d / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("n_sites", [0, 1, 80])
def test_nearest_site_anywhere_on_earth(spark, n_sites):
    rng = random.Random(n_sites)
    place = lambda: (rng.choice([rng.uniform(-90, 90), 89.99, -89.9]), rng.choice([rng.uniform(-180, 180), 179.99, -179.99, 0.0]))
    sites = [(f"site {i}", *place()) for i in range(n_sites)]
    sites += [(f"twin {s[0]}", *s[1:]) for s in sites[:5]] + [("unplaced", None, 1.0)]
    points = [(i, *place()) for i in range(300)]
    df = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = coverage.nearest_sites(df(points, "id int, latitude double, longitude double"), df(sites, "location string, latitude double, longitude double"), ["id"]).collect()
    assert len(got) == len(points)
    known = {s[0]: s[1:] for s in sites[:-1]}
    for r in got:
        at = points[r.id][1:]
        if not known:
            assert r.nearest_site is None and r.nearest_site_km is None
            continue
        best = min(km(at, s) for s in known.values())
        assert abs(r.nearest_site_km - best) < 0.006
        same = [name for name, s in known.items() if s == known[r.nearest_site]]
        assert km(at, known[r.nearest_site]) < best + 1e-6 and r.nearest_site == min(same)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_squares_of_clean_measurements(spark, scale):
    layers = jobs.Layers(spark, data_dir(scale))
    squares = defaultdict(list)
    for r in layers.silver_signal().collect():
        lat, lon = r.latitude, r.longitude
        if lat is None or lon is None or not (-90 <= lat <= 90 and -180 <= lon <= 180) or (lat == 0 and lon == 0):
            continue
        squares[tuple(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_FLOOR) for x in (lat, lon))].append(r)
    sites = {r.location: (r.latitude, r.longitude) for r in layers.raw(feeds.SITE_FEED).collect()}
    got = jobs.coverage_gaps(spark, data_dir(scale)).collect()
    assert {(r.grid_latitude, r.grid_longitude): r.measurements for r in got} == {k: len(v) for k, v in squares.items()}
    for r in got:
        rows = squares[r.grid_latitude, r.grid_longitude]
        poor = sum(x.signal_category == "Poor" for x in rows)
        assert r.high_poor_signal == (100 * poor > 30 * len(rows))
        assert abs(r.poor_signal_pct - 100 * poor / len(rows)) <= 0.00501
        assert abs(r.avg_signal_strength_dbm - sum(x.signal_strength_dbm for x in rows) / len(rows)) <= 0.00501
    for r in got[:: max(1, len(got) // 60)]:
        centre = (float(r.grid_latitude) + 0.005, float(r.grid_longitude) + 0.005)
        assert abs(r.nearest_site_km - min(km(centre, s) for s in sites.values())) < 0.0051
