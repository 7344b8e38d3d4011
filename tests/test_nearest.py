"""Nearest places and the areas filled from them, against comparing everything with everything."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from blotter.operators.nearest import nearest_places
from blotter.plans.area_backfill import missing_area_backfill

STAGED = "crime_id string, community_area string, latitude double, longitude double"


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(half)))


def test_nearest_equals_comparing_all(spark):
    # Made-up places: spread over the earth, within a street, and a few centimetres apart.
    rng = random.Random(4)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    for spread in (1e-3, 1e-7):
        spots += [(41.8 + rng.gauss(0, spread), -87.6 + rng.gauss(0, spread)) for _ in range(150)]
    spots += [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -179.9)]
    rng.shuffle(spots)
    points, places = spots[:120] + [(41.8, -87.6), (0.0, 0.0), (0.0, -180.0)], spots[100:]
    frames = [spark.createDataFrame(rows, "latitude double, longitude double") for rows in (points, places)]
    found = {(r.latitude, r.longitude): r for r in nearest_places(*frames).collect()}
    assert len(found) == len(points)
    for point in points:
        assert abs(found[point].distance - min(metres(point, place) for place in places)) < 1e-3


def test_ties_and_missing_values(spark):
    # Made-up incidents: three share a place, two of them in area 9.
    nan = math.nan
    rows = [("a", "9", 41.0, -87.0), ("b", "9", 41.0, -87.0), ("c", "10", 41.0, -87.0),
            ("d", "2", 42.0, -87.0), ("e", "10", 42.0, -87.0),
            ("p", None, 41.0, -87.0), ("p", "0", 41.0, -87.0), ("q", "09", 42.001, -87.0),
            ("r", None, None, -87.0), ("s", "0", 41.0, nan), ("t", "x", -41.0, 93.0), ("u", "9", None, None)]
    staged = spark.createDataFrame(rows, STAGED)
    areas = spark.createDataFrame([("9",), ("10",), ("2",), ("2",), (None,)], "area_number string")
    found = sorted(map(tuple, missing_area_backfill(staged, areas).collect()), key=str)
    half_way_round = round(metres((-41.0, 93.0), (42.0, -87.0)))
    assert found == [("p", "0", "9", 0), ("p", None, "9", 0), ("q", "09", "10", 111), ("r", None, None, None),
                     ("s", "0", None, None), ("t", "x", "10", half_way_round)]
    nowhere = missing_area_backfill(staged, areas.limit(0))
    assert nowhere.count() == len(rows) and nowhere.where(F.col("filled_area").isNotNull()).count() == 0
    assert missing_area_backfill(staged.limit(0), areas).count() == 0
