"""Near-duplicate pairs against a brute-force search, and code-list disagreements,
on made-up rows that contain the cases the real tables may lack."""

from __future__ import annotations

import datetime as dt
import random

from blotter.plans.breakdowns import iucr_code_consistency
from blotter.plans.duplicates import near_duplicate_incidents

RAW = ("id string, block string, primary_type string, date timestamp_ntz, iucr string, "
       "description string")


def _norm(text):
    return " ".join(text.split()).upper() if text is not None else None


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 10, 1, 0)
    blocks = ["001XX W MAIN ST", "001xx w main st ", "002XX  N OAK AVE", None]
    rows = []
    for i in range(400):
        rows.append((
            str(rng.randint(1, 250)),  # repeated ids on purpose
            rng.choice(blocks),
            rng.choice(["THEFT", "BATTERY", None]),
            base + dt.timedelta(seconds=rng.randint(0, 6 * 3600)),
            "0820", "X",
        ))
    # Exactly ten minutes apart counts; ten minutes and one second does not.
    rows += [("900", "9XX E END", "ARSON", base, "0820", "X"),
             ("901", "9XX E END", "ARSON", base + dt.timedelta(minutes=10), "0820", "X"),
             ("902", "9XX E END", "ARSON", base + dt.timedelta(minutes=20, seconds=1), "0820", "X")]
    raw = spark.createDataFrame(rows, RAW)
    got = {(r.id_a, r.id_b): (r.block, r.crime_type, r.minutes_apart)
           for r in near_duplicate_incidents(raw).collect()}

    expected = {}
    usable = [r for r in rows if r[0] and r[2] and r[3] and _norm(r[1])]
    for a in usable:
        for b in usable:
            if a[0] < b[0] and _norm(a[1]) == _norm(b[1]) and a[2] == b[2]:
                gap = abs((a[3] - b[3]).total_seconds())
                if gap <= 600:
                    key = (a[0], b[0])
                    val = (_norm(a[1]), a[2], int(gap // 60))
                    if key not in expected or val[2] < expected[key][2]:
                        expected[key] = val
    assert {k: v[2] for k, v in got.items()} == {k: v[2] for k, v in expected.items()}
    assert ("900", "901") in got and ("901", "902") not in got
    assert len(got) > 10


def test_code_disagreements_are_grouped(spark):
    codes = spark.createDataFrame(
        [("0820", "THEFT", "$500 AND UNDER", "I", "06", True)],
        "iucr string, primary_type string, description string, index_code string, "
        "fbi_code string, active boolean")
    raw = spark.createDataFrame([
        ("1", None, "THEFT", None, "0820", "$500 AND UNDER"),
        ("2", None, "theft", None, "0820", "$500 AND UNDER"),
        ("3", None, "theft", None, "0820", "$500 AND UNDER"),
        ("4", None, "THEFT", None, "0820", None),
        ("5", None, "BATTERY", None, "9999", "SIMPLE"),
    ], RAW)
    got = sorted(tuple(r) for r in iucr_code_consistency(raw, codes).collect())
    assert got == [
        ("0820", "THEFT", None, 1, "THEFT", "$500 AND UNDER"),
        ("0820", "theft", "$500 AND UNDER", 2, "THEFT", "$500 AND UNDER"),
    ]


def test_lag_percentiles_are_within_one_percent_of_rank(spark, sf001):
    import math

    from blotter import jobs

    got = {r["crime_type"]: r for r in jobs.reporting_lag_percentiles_approx(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/crime_info.parquet")
    lags = {}
    for r in raw.where("id is not null and date is not null and updated_on is not null").collect():
        lags.setdefault(r["primary_type"], []).append((r["updated_on"] - r["date"]).total_seconds() / 86400)
    assert set(got) == set(lags)
    for crime_type, values in lags.items():
        values.sort()
        n = len(values)
        assert got[crime_type]["rows"] == n
        for p, column in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            exact_rank = max(math.ceil(p * n), 1)
            returned = got[crime_type][column]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - returned) < 1e-9]
            assert ranks, (crime_type, column)
            tolerance = math.ceil(0.01 * n)
            assert min(abs(r - exact_rank) for r in ranks) <= tolerance


def test_short_pages_before_later_records(spark):
    import datetime as dt

    from blotter.plans.feed_audit import short_feed_pages

    at = dt.datetime(2026, 12, 2, 6, 0)
    # Made-up request log: run 1 pages 0 (short), 20 (records), 40 (empty); run 2 ends normally.
    rows = [
        (1, 1, 0, 1, at, 200, None, 15, "w", 20), (2, 1, 20, 1, at, None, "ReadTimeout", None, "w", 20),
        (3, 1, 20, 2, at, 200, None, 20, "w", 20), (4, 1, 40, 1, at, 200, None, 0, "w", 20),
        (5, 2, 0, 1, at, 200, None, 20, "w", 20), (6, 2, 20, 1, at, 200, None, 7, "w", 20),
        (7, 2, 40, 1, at, 200, None, 0, "w", 20),
    ]
    fetches = spark.createDataFrame(rows, "fetch_id long, run_id long, page_offset long, attempt int, "
                                    "requested_at timestamp_ntz, status_code int, error string, "
                                    "rows_returned int, where_clause string, page_limit int")
    got = [tuple(r) for r in short_feed_pages(fetches).collect()]
    assert got == [(1, 0, 15, 20, 20)]
