"""Choose places for new small cells, one after the other.

Places are the centres of small squares.  How many measurements each place
reaches is counted once, by dealing every measured point to the places near
it.  After a pick only the points that it newly reaches are dealt again, to take
them off the counts of the places around.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..numeric import pct_r
from ..sources.storage import stored
from .coverage import EARTH_KM, great_circle_km, positioned

PLACES_PER_DEGREE = 1000
AROUND = 360 * PLACES_PER_DEGREE


def _centre(index: Column | int) -> Column | float:
    """Degrees of a square's centre."""
    return (index * 2 + 1) / (2 * PLACES_PER_DEGREE)


def _deal(points: DataFrame, radius_km: float) -> DataFrame:
    """(row, column, n): each point once per place that reaches it."""
    at = lambda degrees: F.floor(degrees * PLACES_PER_DEGREE)
    reach = math.degrees(radius_km / EARTH_KM)
    last = 90 * PLACES_PER_DEGREE
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = F.sequence(F.greatest(at(lat - reach) - 1, F.lit(-last)), F.least(at(lat + reach) + 1, F.lit(last - 1)))
    dealt = points.select("latitude", "longitude", "n", F.explode(rows).alias("row"))
    # Half the difference in longitude that the radius leaves on this row.
    centre = F.radians(_centre(F.col("row")))
    room = math.sin(radius_km / EARTH_KM / 2) ** 2 - F.pow(F.sin((centre - F.radians(lat)) / 2), F.lit(2))
    share = room / F.greatest(F.cos(centre) * F.cos(F.radians(lat)), F.lit(1e-300))
    wide = F.degrees(2 * F.asin(F.sqrt(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))))
    first = at(lon - wide) - 1
    columns = F.sequence(first, F.least(at(lon + wide) + 1, first + AROUND - 1))
    dealt = dealt.select("latitude", "longitude", "n", "row", F.explode(columns).alias("column"))
    km = great_circle_km(lat, lon, _centre(F.col("row")), _centre(F.col("column")))
    # Columns go on across the date line.
    column = F.pmod(F.col("column") + AROUND // 2, F.lit(AROUND)) - AROUND // 2
    return dealt.where(km <= radius_km).select("row", column.alias("column"), "n")


def _reached(pick: Row, km: float) -> Column:
    """Whether a point is within ``km`` of a pick.  The band of latitudes is
    stated too, as it lets a scan skip what is stored elsewhere."""
    latitude, longitude = F.col("latitude"), F.col("longitude")
    band = math.degrees(km / EARTH_KM) + 1e-9
    a, b = _centre(pick.row), _centre(pick.column)
    return latitude.between(a - band, a + band) & (great_circle_km(latitude, longitude, F.lit(a), F.lit(b)) <= km)


def small_cell_plan(signal: DataFrame, radius_km: float = 0.5, cells: int = 20) -> DataFrame:
    """Up to ``cells`` places, each the one that reaches the most measurements
    of poor signal out of reach of all earlier picks.

    Ties go to the smallest latitude, then longitude.  Measurements without a
    position are left out; without any measurement there are no picks.
    """
    poor = positioned(signal.where("signal_category = 'Poor'"))
    points = poor.groupBy("latitude", "longitude").agg(F.count("*").alias("n"))
    points = stored(points.orderBy("latitude", "longitude"), "poor-signal")
    count = lambda dealt: dealt.groupBy("row", "column").agg(F.sum("n").alias("reached"))
    places = stored(count(_deal(points, radius_km)), "places")
    total = points.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    picks: list[Row] = []
    lost: DataFrame | None = None
    while len(picks) < cells:
        open_places = places
        if lost is not None:
            gone = lost.groupBy("row", "column").agg(F.sum("reached").alias("gone"))
            left = F.col("reached") - F.coalesce("gone", F.lit(0))
            open_places = places.join(gone, ["row", "column"], "left").select("row", "column", left.alias("reached")).where("reached > 0")
        best = open_places.orderBy(F.desc("reached"), "row", "column").first()
        if best is None:
            break
        taken = points.where(_reached(best, radius_km))
        for pick in picks:
            taken = taken.where(~_reached(pick, radius_km))
        picks.append(best)
        if len(picks) < cells:
            change = stored(count(_deal(taken, radius_km)).coalesce(1), "places-changed")
            lost = change if lost is None else lost.unionAll(change)
    rows, reached = [], 0
    for i, p in enumerate(picks, 1):
        reached += p.reached
        rows.append((i, p.row, p.column, p.reached, reached, total))
    plan = signal.sparkSession.createDataFrame(rows, "pick_no int, row long, column long, newly_reached long, reached long, total long")
    degrees = lambda c, digits: ((F.col(c) * 2 + 1).cast(DecimalType(10, 0)) / (2 * PLACES_PER_DEGREE)).cast(DecimalType(digits, 4))
    return plan.select("pick_no", degrees("row", 6).alias("latitude"), degrees("column", 7).alias("longitude"), "newly_reached", pct_r("reached", "total").alias("reached_pct"))
