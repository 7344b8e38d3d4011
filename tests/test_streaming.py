"""Streams: the chunked load equals run-by-run merging computed in plain Python, survives
a restart between runs, and ignores a replayed batch; the counting and quarantine
streams survive restarts too."""

from __future__ import annotations

import math
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.plans import ingest
from blotter.schemas import RAW_COLUMNS
from blotter.streaming import chunked_load, district_counts, quarantine, type_counts
from blotter.streaming.group_changes import ChangeTable, VersionTable


def _key(value):
    return (value is not None, value if value is not None else 0)


def python_upsert(target: list[dict], delta: list[dict]) -> list[dict]:
    """Reference merge on dictionaries: strictly newer wins, unmatched inserted, no deletes."""
    carried = [c for c in RAW_COLUMNS if c not in ("case_number", "updated_on", "id")]
    winners, delta_keys = {}, set()
    for row in delta:
        k = row["case_number"]
        if k is None:
            continue
        delta_keys.add(k)
        if row["updated_on"] is None:
            continue
        rank = tuple(_key(row[c]) for c in ["updated_on", "id", *carried])
        if k not in winners or rank > winners[k][0]:
            winners[k] = (rank, row)
    out, target_keys = [], set()
    for row in target:
        k = row["case_number"]
        target_keys.add(k)
        w = winners.get(k)
        if w and row["updated_on"] is not None and w[1]["updated_on"] > row["updated_on"]:
            out.append({**w[1], "case_number": k})
        else:
            out.append(row)
    for row in delta:
        if row["case_number"] is None or row["case_number"] not in target_keys:
            out.append(row)
    return out


def _rows(df):
    return [r.asDict() for r in df.select(*RAW_COLUMNS).collect()]


def _bag(rows):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return Counter(tuple(norm(r[c]) for c in RAW_COLUMNS) for r in rows)


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """The small feed landed as one file per run, in run order (made for the test)."""
    feed = spark.read.parquet(f"{sf0001}/crime_feed.parquet")
    runs = sorted(r[0] for r in feed.select("run_id").distinct().collect())
    folder = tempfile.mkdtemp(prefix="landed-")
    return feed, runs, folder


def _land(feed, folder, runs):
    for run_id in runs:
        feed.where(F.col("run_id") == run_id).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/run={run_id}")


def test_stream_load_matches_run_by_run_merge(spark, sf0001, landed):
    feed, runs, _ = landed
    raw = spark.read.parquet(f"{sf0001}/crime_info.parquet")
    expected = _rows(raw)
    for run_id in runs:
        delta = ingest.to_raw(ingest.prepare_feed(feed.where(F.col("run_id") == run_id)))
        expected = python_upsert(expected, _rows(delta))

    root = tempfile.mkdtemp(prefix="stream-")
    table = chunked_load.stream_load(
        spark, f"{sf0001}/crime_feed.parquet", lambda: raw, f"{root}/raw", f"{root}/ck",
        max_files=None)
    assert table.versions() == runs
    assert _bag(_rows(table.read())) == _bag(expected)


def test_stream_load_resumes_after_restart(spark, sf0001, landed):
    feed, runs, _ = landed
    raw = spark.read.parquet(f"{sf0001}/crime_info.parquet")
    some = runs[:3]
    folder = tempfile.mkdtemp(prefix="landed-")
    _land(feed, folder, some[:1])
    root = tempfile.mkdtemp(prefix="stream-")
    chunked_load.stream_load(spark, folder, lambda: raw, f"{root}/raw", f"{root}/ck")
    _land(feed, folder, some[1:])
    restarted = chunked_load.stream_load(spark, folder, lambda: raw, f"{root}/raw", f"{root}/ck")

    other = tempfile.mkdtemp(prefix="stream-")
    straight = chunked_load.stream_load(spark, folder, lambda: raw, f"{other}/raw", f"{other}/ck")
    assert restarted.versions() == straight.versions() == some
    assert _bag(_rows(restarted.read())) == _bag(_rows(straight.read()))


def district_day_counts(feed):
    """Incidents per district and day by their newest versions, counted in plain Python."""
    newest = {}
    for r in district_counts.feed_versions(feed).collect():
        rank = tuple(_key(v) for v in r[1:])
        newest[r["id"]] = max(newest.get(r["id"], (rank, r)), (rank, r), key=lambda found: found[0])
    counts = Counter((r["police_district"], r["day"]) for _, r in newest.values())
    return Counter((*group, n) for group, n in counts.items())


def test_totals_replace_old_differences(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), ["place"], fold_every=2)
    for batch, moves in enumerate([[("a", 3), (None, 1)], [("a", -3), ("b", 3)], [("b", 1)]]):
        for _ in range(2):  # the second time is a replay
            table.add(spark.createDataFrame(moves, "place string, change long"), batch)
    assert table.totals.versions() == [1]
    assert {tuple(r) for r in table.read().collect()} == {("b", 4), (None, 1)}


def test_records_move_between_groups_by_their_newest_version(spark, tmp_path):
    """Made-up versions: late, repeated and tied ones, and groups without a name."""
    table = VersionTable(spark, str(tmp_path), "id", ["place", "open"], fold_every=2)
    batches = [
        ([("a", 2, "x", None), ("a", 1, "y", True), ("b", 1, None, None)], {("x", None, 1), (None, None, 1)}),
        ([("a", 1, "z", True), ("b", 2, None, None), ("c", 1, "x", True)], {("x", True, 1)}),  # late; stays; new
        ([("a", 2, "x", False), ("b", 3, "x", None)],  # null is lowest in a tie
         {("x", None, -1), ("x", False, 1), (None, None, -1), ("x", None, 1)}),
        ([("a", 2, "x", False), ("c", 2, None, True)], {("x", True, -1), (None, True, 1)}),
        ([("b", 1, "y", True)], set()),
    ]
    for batch, (rows, expected) in enumerate(batches):
        versions = spark.createDataFrame(rows, "id string, version long, place string, open boolean")
        for _ in range(2):  # the second time is a replay
            found = [tuple(r) for r in table.add(versions, batch).collect()]
            assert set(found) == expected and len(found) == len(expected)
    assert table.folded.versions() == [1, 3]


def test_batches_are_compared_together(spark, tmp_path):
    """Made-up versions in eight batches; all but the first two are compared at once."""
    rng, newest, expected = random.Random(3), {}, Counter()
    held, counts = VersionTable(spark, str(tmp_path), "id", ["place"]), ChangeTable(spark, str(tmp_path), ["place"])
    for batch in range(8):
        rows = [(str(rng.randint(1, 40)), rng.randint(1, 9), rng.choice(["x", "y", None])) for _ in range(30)]
        held.receive(spark.createDataFrame(rows, "id string, version long, place string"), batch)
        for i, *version in rows:
            before, now = newest.get(i), max(newest.get(i, version), version, key=lambda v: [_key(x) for x in v])
            expected[batch, now[1]] += 1
            if before is not None:
                expected[batch, before[1]] -= 1
            newest[i] = now
    for batches in ([0, 1], [2, 3, 4, 5, 6, 7]):
        counts.add_batches(held.differences(batches), batches)
    found = {(v, r["place"]): r["change"] for v in counts.changes.versions() for r in counts.changes.read(v).collect()}
    assert counts.changes.versions() == list(range(8)) and found == {k: n for k, n in expected.items() if n}
    assert {r["place"]: r["change"] for r in counts.read().collect()} == Counter(place for _, place in newest.values())


def test_district_counts_survive_restart(spark, sf0001, landed):
    feed, runs, _ = landed
    folder = tempfile.mkdtemp(prefix="landed-")
    _land(feed, folder, runs[:2])
    root = tempfile.mkdtemp(prefix="counts-")
    district_counts.stream_district_daily_counts(spark, folder, f"{root}/c", f"{root}/ck")
    _land(feed, folder, runs[2:6])
    resumed = district_counts.stream_district_daily_counts(spark, folder, f"{root}/c", f"{root}/ck")
    other = tempfile.mkdtemp(prefix="counts-")
    straight = district_counts.stream_district_daily_counts(
        spark, folder, f"{other}/c", f"{other}/ck", max_files=None)
    got = Counter(tuple(r) for r in resumed.read().collect())
    assert got == Counter(tuple(r) for r in straight.read().collect())
    assert got == district_day_counts(feed.where(F.col("run_id").isin(runs[:6])))
    # A later batch writes differences only: at most two rows for each of its incidents.
    changes = resumed.changes
    for version, run in zip(changes.versions()[1:], runs[1:6]):
        touched = feed.where(F.col("run_id") == run).select("id").distinct().count()
        assert changes.read(version).count() <= 2 * touched


def test_type_counts_continue_from_stored_versions(spark, sf0001, landed):
    feed, runs, _ = landed
    folder, raw = tempfile.mkdtemp(prefix="landed-"), f"{sf0001}/crime_info.parquet"
    _land(feed, folder, runs[:1])
    roots = [tempfile.mkdtemp(prefix="types-") for _ in range(2)]
    type_counts.stream_type_year_counts(spark, folder, raw, f"{roots[0]}/c", f"{roots[0]}/ck")
    _land(feed, folder, runs[1:3])
    resumed, straight = (type_counts.stream_type_year_counts(spark, folder, raw, f"{root}/c", f"{root}/ck") for root in roots)
    assert Counter(map(tuple, resumed.read().collect())) == Counter(map(tuple, straight.read().collect()))
    # Every version of an incident is stored once, and each incident counts once.
    stored = spark.read.parquet(f"{roots[0]}/c/versions").select("id").distinct().count()
    assert resumed.read().agg(F.sum("change")).first()[0] == stored


def test_quarantine_rows_land_once(spark, sf0001, landed):
    feed, runs, _ = landed
    folder = tempfile.mkdtemp(prefix="landed-")
    _land(feed, folder, runs[:3])
    root = tempfile.mkdtemp(prefix="q-")
    quarantine.stream_quarantine(spark, folder, root)
    quarantine.stream_quarantine(spark, folder, root)
    clean = quarantine.read_sink(spark, f"{root}/clean")
    bad = quarantine.read_sink(spark, f"{root}/quarantine")
    part = feed.where(F.col("run_id").isin(runs[:3]))
    assert clean.count() + bad.count() == part.count()
    assert bad.where(F.size("problems") == 0).count() == 0


def test_a_run_may_arrive_as_several_files(spark, sf0001, landed):
    feed, runs, _ = landed
    raw = spark.read.parquet(f"{sf0001}/crime_info.parquet")
    whole, parts = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="landed-")
    run = feed.where(F.col("run_id") == runs[0])
    run.coalesce(1).write.mode("overwrite").parquet(f"{whole}/run={runs[0]}")
    run.repartition(3).write.mode("overwrite").parquet(f"{parts}/run={runs[0]}")
    tables = []
    for folder in (whole, parts):
        root = tempfile.mkdtemp(prefix="stream-")
        tables.append(chunked_load.stream_load(spark, folder, lambda: raw, f"{root}/raw", f"{root}/ck"))
    assert tables[0].versions() == tables[1].versions() == [runs[0]]
    assert _bag(_rows(tables[0].read())) == _bag(_rows(tables[1].read()))

    # One more file for the run that is applied already.
    run.limit(5).coalesce(1).write.mode("append").parquet(f"{parts}/run={runs[0]}")
    with pytest.raises(Exception, match="arrived after run"):
        chunked_load.stream_load(spark, parts, lambda: raw, f"{root}/raw", f"{root}/ck")


def test_district_counts_replay_a_batch_that_was_not_committed(spark, sf0001, landed):
    feed, runs, _ = landed
    folder, root = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="counts-")
    _land(feed, folder, runs[:1])
    table = district_counts.stream_district_daily_counts(spark, folder, f"{root}/c", f"{root}/ck")
    for name in ("0", ".0.crc"):  # as if the stream had stopped before its last commit
        os.remove(f"{root}/ck/commits/{name}")
    _land(feed, folder, runs[1:3])
    district_counts.stream_district_daily_counts(spark, folder, f"{root}/c", f"{root}/ck")
    assert Counter(map(tuple, table.read().collect())) == district_day_counts(feed.where(F.col("run_id").isin(runs[:3])))
