"""History and time-series reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.plans import feed_audit, timeseries
from blotter.schemas import FEED_SCHEMA, RAW_SCHEMA

DEC = {day: dt.datetime(2026, 12, day) for day in (1, 2, 3)}


def _at(day: int, hour: int, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return DEC[day].replace(hour=hour, minute=minute, second=second, microsecond=micro)


def _table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


@pytest.fixture(scope="module")
def tables(spark):
    raw = _table(spark, RAW_SCHEMA, [
        dict(id="1", case_number="C1", primary_type="THEFT", arrest=False, date=dt.datetime(2026, 11, 20, 10),
             updated_on=_at(1, 6)),
        dict(id="2", case_number="C2", primary_type="THEFT", arrest=False, updated_on=_at(1, 5)),
    ])
    common = dict(page_offset=0, fetched_at=_at(3, 12))
    feed = _table(spark, FEED_SCHEMA, [common | row for row in [
        dict(run_id=1, id="1", case_number="C1", primary_type="THEFT", arrest="false",
             date="2026-11-21T10:00:00.000", updated_on="2026-12-02T06:00:00.500"),
        # As old as the stored version: the feed's wins.
        dict(run_id=1, id="2", case_number="C2", primary_type="BATTERY", arrest="true",
             updated_on="2026-12-01T05:00:00.000"),
        dict(run_id=1, id="3", case_number="C3", primary_type="ARSON", arrest="true",
             updated_on="2026-12-01T05:59:59.000"),
        dict(run_id=2, id="1", case_number="C1", primary_type="ROBBERY", arrest="true",
             updated_on="2026-12-03T07:00:00.000"),
        # Exactly at the cursor, which is cut to whole seconds.
        dict(run_id=2, id="3", case_number="C3", primary_type="ARSON", arrest="false",
             updated_on="2026-12-02T06:00:00.000"),
        dict(run_id=2, id=None, case_number="C5", arrest="false", updated_on="2026-12-02T05:00:00.000"),
        dict(run_id=2, id="4", case_number="C4", arrest="false", updated_on="soon"),
    ]])
    return raw, feed


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_records_below_the_cursor_are_late(tables):
    assert _rows(feed_audit.late_records_missed(*tables)) == [
        ("2", "C2", 1, _at(1, 5), _at(1, 6)),
        ("3", "C3", 1, _at(1, 5, 59, 59), _at(1, 6)),
        (None, "C5", 2, _at(2, 5), _at(2, 6)),
    ]


def test_ids_are_new_once(tables):
    assert _rows(feed_audit.new_incidents_per_run(*tables)) == [(1, 3, 1, 2, 0), (2, 4, 1, 2, 1)]


def _staged(spark, days: list[tuple[str | None, str]]):
    return spark.createDataFrame(
        [(kind, dt.date.fromisoformat(day)) for kind, day in days], "crime_type string, crime_date date")


def test_year_to_date_ends_on_the_same_day_a_year_before(spark):
    staged = _staged(spark, [
        ("THEFT", "2024-01-01"), ("THEFT", "2024-02-29"), ("THEFT", "2023-01-01"), ("THEFT", "2023-02-28"),
        ("THEFT", "2023-03-01"), ("THEFT", "2022-12-31"), ("ARSON", "2024-01-15"), ("FRAUD", "2023-06-01"),
        (None, "2023-02-01"), (None, "2023-02-02"), (None, "2023-02-03"), (None, "2024-02-01")])
    assert _rows(timeseries.year_to_date_comparison(staged)) == [
        ("ARSON", 1, 0, 1, None), ("THEFT", 2, 2, 0, 0.0), (None, 1, 3, -2, -66.67)]


def test_trailing_year_holds_twelve_months(spark):
    staged = _staged(spark, [
        ("THEFT", "2023-01-10"), ("THEFT", "2023-01-31"), ("THEFT", "2024-01-05"), ("ARSON", "2024-02-01")])
    quiet = [("THEFT", dt.date(2023, month, 1), 0, 2) for month in range(2, 13)]
    assert _rows(timeseries.trailing_12_month_by_type(staged)) == sorted([
        ("ARSON", dt.date(2024, 2, 1), 1, 1),
        ("THEFT", dt.date(2023, 1, 1), 2, 2), *quiet,
        ("THEFT", dt.date(2024, 1, 1), 1, 1), ("THEFT", dt.date(2024, 2, 1), 0, 1)], key=str)
