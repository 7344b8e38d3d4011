"""Change points, against trying every division, and on planted changes."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest

from blotter.plans import change_points


def every_division(counts, least, price):
    def spread(part):
        return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

    n, found = len(counts), []
    for number in range(n):
        for cuts in combinations(range(1, n), number):
            edges = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            if number == 0 or min(map(len, parts)) >= least:
                found.append((sum(map(spread, parts)) + price * spread(counts) * len(parts), len(parts), edges[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(30))
def test_cheapest_division_equals_brute_force(seed):
    rng = random.Random(seed)
    counts = [rng.randint(0, 2) + 3 * (i // rng.randint(2, 5) % 2) for i in range(rng.randint(1, 11))]
    least, price = rng.randint(1, 4), Fraction(rng.randint(0, 4), 20)
    assert change_points.segment_starts(counts, least, price) == every_division(counts, least, price)


def test_planted_changes_are_found(spark):
    # Made-up incidents: one type's level rises in 2003, another stays level and a third has no date.
    rows = []
    for i in range(60):
        month = dt.date(2000 + i // 12, i % 12 + 1, 15)
        rows += [("THEFT", month)] * (2 + i % 2 + 8 * (i >= 36)) + [(None, month)] * 3
    rows += [("RARE", dt.date(2001, 5, 1)), ("UNDATED", None)]
    found = change_points.type_change_points(spark.createDataFrame(rows, "crime_type string, crime_date date")).collect()
    levels = {(r.crime_type, r.segment_start): (r.segment_end, r.monthly_mean) for r in found}
    assert levels == {
        ("THEFT", dt.date(2000, 1, 1)): (dt.date(2002, 12, 1), 2.5), ("THEFT", dt.date(2003, 1, 1)): (dt.date(2004, 12, 1), 10.5),
        (None, dt.date(2000, 1, 1)): (dt.date(2004, 12, 1), 3.0), ("RARE", dt.date(2000, 1, 1)): (dt.date(2004, 12, 1), 1 / 60)}
