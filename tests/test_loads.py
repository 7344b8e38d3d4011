"""Upsert edge cases on hand-made rows, replays, parsing of feed text, the cursor,
and the choice between full and incremental loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions import exact_pct, parse_coordinate, parse_feed_timestamp, text_to_flag
from blotter.operators.merge import upsert
from blotter.plans import ingest
from blotter.sources.tables import SnapshotTable

SCHEMA = "case_number string, id string, updated_on int, note string"

# Made-up merge cases: (key, id, version); integers stand in for update times.
TARGET = [
    ("A", "1", 10), ("B", "2", 10), ("C", "3", 10), ("D", "4", None), ("E", "5", 10),
    ("F", "6", 10), ("G", "7", 10), ("G", "8", 30), ("J", "13", 10), (None, "9", 10),
]
DELTA = [
    ("A", "1", 20), ("B", "2", 10), ("C", "3", 5), ("D", "4", 20), ("E", "5", None),
    ("G", "7", 20), ("H", "10", 20), ("I", "11", 20), ("I", "12", 25), ("J", "13", 20),
    ("J", "13", 25), (None, "9", 20),
]


def _frame(spark, rows, note):
    return spark.createDataFrame([(k, i, v, note) for k, i, v in rows], SCHEMA)


def _bag(df):
    return sorted((r.case_number or "", r.id, r.updated_on if r.updated_on is not None else -1, r.note)
                  for r in df.collect())


def test_upsert_cases(spark):
    out = upsert(_frame(spark, TARGET, "t"), _frame(spark, DELTA, "d"))
    assert _bag(out) == sorted([
        ("A", "1", 20, "d"), ("B", "2", 10, "t"), ("C", "3", 10, "t"), ("D", "4", -1, "t"),
        ("E", "5", 10, "t"), ("F", "6", 10, "t"), ("G", "7", 20, "d"), ("G", "8", 30, "t"),
        ("H", "10", 20, "d"), ("I", "11", 20, "d"), ("I", "12", 25, "d"), ("J", "13", 25, "d"),
        ("", "9", 10, "t"), ("", "9", 20, "d"),
    ])


def test_upsert_replay_inserts_only_null_and_repeated_unmatched_keys(spark):
    delta = _frame(spark, DELTA, "d")
    once = upsert(_frame(spark, TARGET, "t"), delta)
    twice = upsert(once, delta)
    assert len(_bag(twice)) == 15
    assert [r for r in _bag(twice) if r[0] == "I"] == [("I", "12", 25, "d"), ("I", "12", 25, "d")]


def test_upsert_rejects_columns_the_target_lacks(spark):
    target = _frame(spark, TARGET, "t")
    delta = _frame(spark, DELTA, "d").withColumn("extra", F.lit(1))
    with pytest.raises(ValueError):
        upsert(target, delta)


def test_feed_text_parsing(spark):
    rows = [("2024-01-07T23:59:59.123", "41.88", "true"), ("junk", "x", "False"),
            ("2024-02-30T00:00:00.000", "", "TRUE "), (None, "NaN", "Y"),
            ("2024-01-07 23:59:59", None, None)]
    df = spark.createDataFrame(rows, "t string, c string, f string")
    got = df.select(parse_feed_timestamp(F.col("t")).alias("t"), parse_coordinate(F.col("c")).alias("c"),
                    text_to_flag(F.col("f")).alias("f")).collect()
    assert got[0]["t"] == dt.datetime(2024, 1, 7, 23, 59, 59, 123000) and got[0]["c"] == 41.88
    assert [r["t"] for r in got[1:]] == [None] * 4
    assert [r["c"] for r in got[1:]] == [None] * 4
    assert [r["f"] for r in got] == [True, False, None, None, None]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(201, 20000), (23, 160), (-1, 32), (1, 20001), (1, 0)], "a long, n long")
    assert [r[0] for r in df.select(exact_pct(F.col("a"), F.col("n"))).collect()] == [
        1.01, 14.38, -3.13, 0.0, None]


def test_watermark_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    raw = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30, 0, 500000),)], "updated_on timestamp_ntz")
    row = ingest.high_watermark(raw).collect()[0]
    assert row["watermark"] == dt.datetime(2024, 3, 10, 2, 30, 0)
    assert row["feed_filter"] == "updated_on >= '2024-03-10T02:30:00.000'"


def test_changed_since_is_inclusive_at_the_second(spark):
    raw = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, 59, 987000),)],
                                "updated_on timestamp_ntz")
    prepared = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 23, 59, 59),), (dt.datetime(2024, 1, 7, 23, 59, 58, 999000),)],
        "updated_on timestamp_ntz")
    kept = ingest.changed_since(prepared, ingest.watermark_value(raw)).collect()
    assert [r[0] for r in kept] == [dt.datetime(2024, 1, 7, 23, 59, 59)]


def test_load_counts_agree_with_the_rows_processed_report(spark, sf001):
    raw = jobs.read_input(spark, sf001, "crime_info")
    prepared = ingest.prepare_feed(jobs.read_input(spark, sf001, "crime_feed"))
    report = {r["mode"]: r for r in ingest.rows_processed_report(spark, raw, prepared).collect()}
    full = ingest.full_load(prepared, SnapshotTable(spark, tempfile.mkdtemp(prefix="raw-")))
    inc = ingest.incremental_load(raw, prepared, SnapshotTable(spark, tempfile.mkdtemp(prefix="raw-")))
    assert (full.rows_read, full.rows_inserted, full.rows_updated) == (
        report["full"]["rows_read"], report["full"]["rows_inserted"], 0)
    assert (inc.rows_read, inc.rows_inserted, inc.rows_updated) == (
        report["incremental"]["rows_read"], report["incremental"]["rows_inserted"],
        report["incremental"]["rows_updated"])
    assert inc.rows_updated > 0 and inc.rows_inserted > 0


def test_load_feed_chooses_by_the_raw_table_state(spark, sf0001):
    prepared = ingest.prepare_feed(jobs.read_input(spark, sf0001, "crime_feed"))
    missing = os.path.join(tempfile.mkdtemp(), "no_table")
    result = ingest.load_feed(spark, missing, prepared, SnapshotTable(spark, tempfile.mkdtemp()))
    assert result.mode == "full"

    empty = os.path.join(tempfile.mkdtemp(), "empty")
    jobs.read_input(spark, sf0001, "crime_info").limit(0).write.parquet(empty)
    result = ingest.load_feed(spark, empty, prepared, SnapshotTable(spark, tempfile.mkdtemp()))
    assert result.mode == "full"

    broken = os.path.join(tempfile.mkdtemp(), "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")  # deliberately corrupted file, made for the test
    target = SnapshotTable(spark, tempfile.mkdtemp())
    with pytest.raises(Exception):
        ingest.load_feed(spark, broken, prepared, target)
    assert target.versions() == []


def test_empty_feed_keeps_the_previous_table(spark, sf0001):
    target = SnapshotTable(spark, tempfile.mkdtemp(prefix="raw-"))
    target.write(ingest.to_raw(ingest.prepare_feed(jobs.read_input(spark, sf0001, "crime_feed"))))
    before = target.versions()
    empty = ingest.prepare_feed(jobs.read_input(spark, sf0001, "crime_feed").limit(0))
    result = ingest.full_load(empty, target)
    assert target.versions() == before and result.rows_read == 0


def test_column_names_and_append(spark):
    from blotter.operators.columns import append, lower_columns, upper_columns

    a = spark.createDataFrame([("1", "x")], "Id string, Block string")
    b = spark.createDataFrame([("2",)], "ID string")
    assert upper_columns(a).columns == ["ID", "BLOCK"]
    assert lower_columns(a).columns == ["id", "block"]
    both = append(upper_columns(a), b, upper_columns(a))
    assert sorted((r.ID, r.BLOCK) for r in both.collect()) == [("1", "x"), ("1", "x"), ("2", None)]


def test_publish_as_view_or_snapshot(spark):
    from blotter.sources.tables import publish

    df = spark.createDataFrame([(1,), (2,)], "n int")
    assert publish(df, "numbers_view", "view").count() == 2
    assert spark.table("numbers_view").count() == 2
    root = tempfile.mkdtemp(prefix="pub-")
    first = publish(df, "numbers", "table", root)
    second = publish(df.where("n > 1"), "numbers", "table", root)
    assert (first.count(), second.count()) == (2, 1)
    assert SnapshotTable(spark, f"{root}/numbers").versions() == [0, 1]
    with pytest.raises(ValueError):
        publish(df, "numbers", "chart", root)


def test_snapshot_write_of_a_committed_version_is_a_no_op(spark):
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="snap-"))
    table.write(spark.createDataFrame([(1,)], "n int"), version=7)
    again = table.write(spark.createDataFrame([(1,), (2,)], "n int"), version=7)
    assert again.count() == 1 and table.versions() == [7]


def test_feed_fields_absent_from_the_input_read_as_null(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="feed-")
    spark.read.parquet(f"{sf0001}/crime_feed.parquet").drop("location_description", "beat").write.parquet(
        f"{folder}/crime_feed.parquet")
    out = jobs.feed_json_prepare(spark, folder)
    assert "location_description" in out.columns and "beat" in out.columns
    assert out.where(F.col("location_description").isNotNull() | F.col("beat").isNotNull()).count() == 0
    assert out.count() == spark.read.parquet(f"{sf0001}/crime_feed.parquet").count()
