"""Near repeats against a brute-force count, on made-up rows with one very busy place."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from blotter.plans import near_repeats

RAW = "id string, primary_type string, date timestamp_ntz, latitude double, longitude double"


def _metres(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    chord = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * near_repeats.EARTH_RADIUS * math.asin(math.sqrt(chord))


def test_counts_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_repeats, "BLOCK_ROWS", 16)  # the busy place needs many blocks
    rng = random.Random(11)
    # Around the busy place, in one spot, and on both sides of the 180th meridian.
    places = [lambda: (41.9 + rng.uniform(0, 0.004), -87.6 + rng.uniform(0, 0.004)),
              lambda: (41.9, -87.6),
              lambda: (-16.5, rng.choice([179.9995, -179.9995]))]
    rows = [(str(rng.randint(1, 300)), rng.choice(["THEFT", "ARSON"]),
             dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 500)), *rng.choice(places)())
            for _ in range(500)]
    now = dt.datetime(2025, 1, 1)
    rows += [(None, "THEFT", now, 41.9, -87.6), ("1", None, now, 41.9, -87.6), ("2", "THEFT", None, 41.9, -87.6),
             ("3", "THEFT", now, None, -87.6), ("4", "THEFT", now, 41.9, math.nan), ("5", "ALONE", now, 41.9, -87.6)]

    expected = Counter({(kind, week): 0 for kind in ("THEFT", "ARSON", "ALONE") for week in range(26)})
    usable = [r for r in rows if None not in r and not math.isnan(r[4])]
    for i, a in enumerate(usable):
        for b in usable[:i]:
            week = abs((a[2].date() - b[2].date()).days) // 7
            if a[0] != b[0] and a[1] == b[1] and week < 26 and _metres(a[3:], b[3:]) <= 200:
                expected[a[1], week] += 1
    found = near_repeats.near_repeat_decay(spark.createDataFrame(rows, RAW)).collect()
    assert {(r["crime_type"], r["lag_week"]): r["pairs"] for r in found} == dict(expected)
    assert len(found) == len(expected) and sum(expected.values()) > 5000


def test_no_rows_give_no_types(spark):
    assert near_repeats.near_repeat_decay(spark.createDataFrame([], RAW)).collect() == []


def test_pairs_that_lie_across_tiles_are_counted_once(spark):
    """Made-up rows spread thinly over many tiles and years."""
    rng = random.Random(3)
    rows = [(str(i), "THEFT", dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 1500)),
             41.9 + rng.uniform(0, 0.02), -87.6 + rng.uniform(0, 0.02)) for i in range(700)]
    expected = Counter({week: 0 for week in range(26)})
    for i, a in enumerate(rows):
        for b in rows[:i]:
            week = abs((a[2] - b[2]).days) // 7
            if week < 26 and _metres(a[3:], b[3:]) <= 200:
                expected[week] += 1
    found = near_repeats.near_repeat_decay(spark.createDataFrame(rows, RAW)).collect()
    assert {r["lag_week"]: r["pairs"] for r in found} == dict(expected) and sum(expected.values()) > 300


def test_many_small_groups_are_counted_at_once():
    groups = 1000  # each with a pair a week apart, at one place
    day = np.tile([100, 107], groups)
    same = np.zeros(2 * groups)
    rows = pa.table({"crime_type": ["THEFT", "THEFT", "ARSON", "ARSON"] * (groups // 2), "x": same, "y": same, "z": same,
                     "day": day, "rows": np.ones_like(day), "marks": np.zeros_like(day)})
    counts = near_repeats._count_pairs(rows, np.arange(2 * groups) % 2 == 0, 200.0, 2).to_pylist()
    assert counts == [{"crime_type": kind, "counts": [0, groups // 2]} for kind in ("THEFT", "ARSON")]
