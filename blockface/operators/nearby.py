"""Places within a given distance of one another.

Places are put into cubes of the given width around the earth's centre, so that two
places that are near each other lie in the same or in neighbouring cubes.  That makes
nearness an equi-join, which also holds at the poles and across the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0

_NUMBER = r"([-+]?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)"
FIRST_PAIR = _NUMBER + r"\s+" + _NUMBER


def first_coordinate(wkt: Column, which: int) -> Column:
    """Longitude (1) or latitude (2) of the first pair in a geometry text; null without one."""
    return F.regexp_extract(wkt, FIRST_PAIR, which).try_cast("double")


def distance(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Great-circle distance in metres between two places in degrees."""
    across = F.pow(F.sin(F.radians(to_lat - lat) / 2), 2)
    along = F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * F.pow(F.sin(F.radians(to_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), across + along)))


def sum_nearby(points: DataFrame, metres: float) -> DataFrame:
    """``points`` (id, lon, lat, n) with ``nearby``, the points within ``metres``, and ``nearby_n``, their sum of ``n``.

    Each point is near itself.  Points at exactly the same place are added up before
    places are compared, so a place that many points share is one row there.
    """
    places = points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("points"), F.sum("n").alias("n"))
    # Slightly wider than the distance, so that rounding parts no pair.
    width = metres * 1.001
    cube = lambda c: F.floor(c * EARTH_RADIUS / width)
    level = F.cos(F.radians("lat"))
    cubes = places.select(
        "*",
        cube(level * F.cos(F.radians("lon"))).alias("x"),
        cube(level * F.sin(F.radians("lon"))).alias("y"),
        cube(F.sin(F.radians("lat"))).alias("z"),
    )
    around = cubes.select("lon", "lat", "x", "y", "z")
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = cubes.select("x", "y", "z", "points", "n", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"))
    near = distance(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat")) <= metres
    sums = (
        around.join(others, ["x", "y", "z"])
        .where(near)
        .groupBy("lon", "lat")
        .agg(F.sum("points").cast("bigint").alias("nearby"), F.sum("n").cast("bigint").alias("nearby_n"))
    )
    return points.join(sums, ["lon", "lat"])
