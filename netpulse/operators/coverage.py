"""Signal coverage on a grid of small squares, with the nearest cell site.

Nearest sites are searched in space, not on the map: points on a sphere are
placed in cubes of the space around it, where neither the poles nor the date
line are special.  A site within one cube's width of a point lies in the
point's cube or one of its 26 neighbours, so each round joins points with the
sites of those cubes only, and points without a site that near go on to the
next round with wider cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..numeric import ROUNDING_DECIMAL, mean_r, pct_r, round_half_up
from ..sources.storage import stored

EARTH_KM = 6371.0
#: Width of the first round's cubes, and how much wider each round's are.
FIRST_KM, WIDER = 20.0, 4
#: Share of poor measurements above which a square calls for a new cell.
HIGH_POOR_PCT = 30
SQUARES_PER_DEGREE = 100


def _axes(latitude: Column, longitude: Column) -> list[Column]:
    """Place of a point on the unit sphere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_sites(points: DataFrame, sites: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, nearest_site, nearest_site_km) of every point with ``latitude``
    and ``longitude``; NULL if there are no sites.

    ``sites`` has ``location``, ``latitude`` and ``longitude``; of sites at the
    same distance the first by location counts.
    """
    places = points.select(*keys, "latitude", "longitude", *[a.alias(f"_{i}") for i, a in enumerate(_axes(F.col("latitude"), F.col("longitude")))])
    sites = sites.where("latitude is not null and longitude is not null")
    sites = sites.select("location", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *[a.alias(f"s{i}") for i, a in enumerate(_axes(F.col("latitude"), F.col("longitude")))])
    found, width = [], FIRST_KM / EARTH_KM
    left = stored(places, "points")
    while not left.isEmpty():
        last = width >= 2  # as wide as the sphere: every site is in reach
        cube = lambda axis: F.floor(F.col(axis) / width)
        near = sites
        for i in range(3):
            near = near.withColumn(f"c{i}", F.explode(F.array(*[cube(f"s{i}") + d for d in (-1, 0, 1)])))
        here = left.withColumns({f"c{i}": cube(f"_{i}") for i in range(3)})
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        # The straight line is shorter than the way along the surface.
        pairs = here.join(near, ["c0", "c1", "c2"]).withColumn("km", km).where(F.lit(last) | (F.col("km") <= width * EARTH_KM))
        best = stored(pairs.groupBy(*keys).agg(F.min(F.struct("km", "location")).alias("best")), "nearest")
        found.append(best)
        if last:
            break
        left = stored(left.join(best, keys, "left_anti"), "points")
        width *= WIDER
    result = places.select(*keys)
    if not found:
        return result.withColumns({"nearest_site": F.lit(None).cast("string"), "nearest_site_km": F.lit(None).cast("double")})
    union = found[0]
    for more in found[1:]:
        union = union.unionAll(more)
    joined = result.join(union, keys, "left")
    return joined.select(*keys, F.col("best.location").alias("nearest_site"), round_half_up(F.col("best.km")).alias("nearest_site_km"))


def positioned(signal: DataFrame) -> DataFrame:
    """Measurements with a position: not NULL, NaN, out of range or 0, 0."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return signal.where(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))


def coverage_gaps(signal: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per square of 0.01 degrees with clean measurements: how many,
    their mean strength and poor share, and the site nearest to its centre.

    Measurements without a position (NULL, NaN, out of range or 0, 0) are left
    out; their locality text plays no part.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = positioned(signal)
    # Rounded down on the decimal value: 0.29 * 100 is less than 29 in doubles.
    square = lambda c: F.floor(c.cast(ROUNDING_DECIMAL) * SQUARES_PER_DEGREE).cast("int")
    poor = F.count_if(F.col("signal_category") == "Poor")
    squares = placed.groupBy(square(lat).alias("row"), square(lon).alias("column")).agg(
        F.count("*").alias("measurements"), mean_r("signal_strength_dbm").alias("avg_signal_strength_dbm"), poor.alias("poor")
    )
    squares = stored(squares, "squares")
    centre = lambda c: (F.col(c) * 2 + 1) / (2 * SQUARES_PER_DEGREE)
    nearest = nearest_sites(squares.select("row", "column", centre("row").alias("latitude"), centre("column").alias("longitude")), sites, ["row", "column"])
    degrees = lambda c, digits: (F.col(c).cast(DecimalType(10, 0)) / SQUARES_PER_DEGREE).cast(DecimalType(digits, 2))
    return squares.join(nearest, ["row", "column"]).select(
        degrees("row", 4).alias("grid_latitude"),
        degrees("column", 5).alias("grid_longitude"),
        "measurements",
        "avg_signal_strength_dbm",
        pct_r("poor", "measurements").alias("poor_signal_pct"),
        (F.col("poor") * 100 > F.col("measurements") * HIGH_POOR_PCT).alias("high_poor_signal"),
        "nearest_site",
        "nearest_site_km",
    )
