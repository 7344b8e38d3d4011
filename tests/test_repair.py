"""Restoring missed records, the history of quality reports, and finding differences."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators.differences import differing_ranges, key_range
from blotter.plans import repair

@pytest.fixture(scope="module")
def few_runs(spark, sf0001, tmp_path_factory):
    """The small tables with the first nine feed runs."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("crime_info", "check_rules"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    feed = spark.read.parquet(f"{sf0001}/crime_feed.parquet")
    runs = sorted(r[0] for r in feed.select("run_id").distinct().collect())[:9]
    feed.where(F.col("run_id").isin(runs)).write.parquet(f"{folder}/crime_feed.parquet")
    return folder


ROW = "id string, note string, other string, updated_on int, latitude double"


def test_digests_find_exactly_the_changed_ranges(spark):
    rng = random.Random(1)
    rows = [(str(i), f"note {i}", None, i, float("nan") if i % 9 == 0 else i / 7) for i in range(3000)]
    changed = list(rows)
    lost, altered = rng.sample(range(3000), 5), rng.sample(range(3000), 5)
    for i in altered:  # a value moves to the column beside it
        changed[i] = (rows[i][0], None, rows[i][1], *rows[i][3:])
    changed = [r for i, r in enumerate(changed) if i not in lost]
    rng.shuffle(changed)
    left, right = (spark.createDataFrame(r, ROW) for r in (rows, changed))
    found = {r["range"] for r in differing_ranges(left, right, "id", left.columns, 500).collect()}
    ids = [rows[i][0] for i in {*lost, *altered}]
    assert found == {r[0] for r in left.where(F.col("id").isin(ids)).select(key_range("id", 500)).collect()}
    assert len(found) <= 10


@pytest.mark.parametrize("range_rows", [1, 1000])
def test_every_incident_ends_in_one_row(spark, tmp_path, range_rows):
    nan = float("nan")
    newest = [("same", "a", None, 1, nan), ("late", "b", None, 5, 1.0), ("missing", "c", None, 1, None), ("twice", "d", None, 1, None)]
    held = [newest[0], ("late", "old", None, 4, 1.0), newest[3], newest[3], (None, "x", None, 9, None), (None, "x", None, 9, None),
            ("unknown", "y", None, None, None), ("unknown", "z", None, None, None)]
    table, known = spark.createDataFrame(held, ROW), spark.createDataFrame(newest, ROW)
    fixed = repair.repair_table(table, known, str(tmp_path / "once"), range_rows)
    done = Counter((r["id"], r["note"], r["repair"]) for r in fixed.collect())
    assert done == Counter({("same", "a", "kept"): 1, ("late", "b", "replaced"): 1, ("missing", "c", "added"): 1,
                            ("twice", "d", "replaced"): 1, (None, "x", "kept"): 2, ("unknown", "y", "kept"): 1,
                            ("unknown", "z", "kept"): 1})
    assert tuple(spark.read.parquet(f"{tmp_path}/once/log/v=00000000").first()) == (1, 2)
    again = repair.repair_table(fixed.drop("repair"), known, str(tmp_path / "twice"), range_rows)
    assert {r["repair"] for r in again.collect()} == {"kept"} and again.count() == fixed.count()


def test_missed_records_of_the_feed_are_restored(spark, few_runs):
    newest = {r["id"]: r for r in jobs.latest_version_per_incident(spark, few_runs).collect()}
    rows = jobs.raw_table_repair(spark, few_runs).drop("repair").where("id is not null").collect()
    found = {r["id"]: r for r in rows if r["id"] in newest}
    assert len(found) == len(newest) and sum(r["id"] in newest for r in rows) == len(newest)
    assert all(repr(found[i]) == repr(newest[i]) for i in newest)


def test_snapshots_left_after_all_loads(spark, few_runs):
    left = {r["run_id"]: r for r in jobs.raw_snapshot_expiry(spark, few_runs).collect()}
    runs = sorted(r[0] for r in jobs.read_feed_table(spark, few_runs).select("run_id").distinct().collect())
    assert sorted(left) == [runs[0], *runs[-7:]]
    assert [run for run, r in left.items() if r["in_use"]] == [runs[0]]
    final = jobs.consecutive_daily_loads(spark, few_runs)
    assert left[runs[-1]]["table_rows"] == final.count()
