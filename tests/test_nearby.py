"""Nearness through cubes equals comparing all places."""

from __future__ import annotations

import math
import random

from blockface.operators.nearby import EARTH_RADIUS, sum_nearby
from blockface.plans.hot_spots import segment_places


def metres(a, b):
    (x, y), (u, v) = [(math.radians(p[0]), math.radians(p[1])) for p in (a, b)]
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(h))


def test_nearby_points_equal_comparing_all(spark):
    rng = random.Random(5)
    centres = [(-73.9, 40.7), (179.9999, -16.5), (-179.9999, -16.5), (10.0, 89.999), (-170.0, 89.999)]
    points = []
    for i in range(300):
        lon, lat = rng.choice(centres)
        points.append((str(i), lon + rng.uniform(-0.005, 0.005), min(90.0, lat + rng.uniform(-0.004, 0.001)), i % 7))
    points += [(f"same-{i}", *points[0][1:3], 1) for i in range(40)]
    got = {r["id"]: (r["nearby"], r["nearby_n"]) for r in
           sum_nearby(spark.createDataFrame(points, "id string, lon double, lat double, n long"), 250).collect()}
    for i, lon, lat, _ in points:
        near = [n for _, x, y, n in points if metres((lon, lat), (x, y)) <= 250]
        assert got[i] == (len(near), sum(near)), i


def test_places_of_segment_ids(spark):
    rows = [
        ("1", "LINESTRING (-73.5 40.5, -73.6 40.6)"), ("1", "LINESTRING (-73.4 40.4, -73.6 40.6)"), ("1", None),
        ("2", "POINT EMPTY"), ("2", "POINT (1e1 -2.)"), ("3", "POINT EMPTY"), ("4", None),
    ]
    got = segment_places(spark.createDataFrame(rows, "physicalid string, geom_wkt string")).collect()
    assert {tuple(r) for r in got} == {("1", -73.4, 40.4), ("2", 10.0, -2.0)}
