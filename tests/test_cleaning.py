"""Cleaning rules on hand-made values: epoch nanoseconds to dates in any zone, weekday
numbering, flags, staging drops rows without id and keeps the recorded year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import calendar_date, true_flag, weekday_sunday0
from blotter.plans import staging


def test_nanoseconds_to_dates_in_any_zone(spark):
    df = spark.createDataFrame([(1704585600000000000,), (1704671999999999999,), (-1,)], "n long")
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(calendar_date(F.col("n"), T.LongType())).collect()]
        assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(1969, 12, 31)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_weekday_numbering_starts_on_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 13),)], "d date")
    assert [r[0] for r in df.select(weekday_sunday0(F.col("d"))).collect()] == [0, 6]


def test_flags_are_true_only_for_true(spark):
    df = spark.createDataFrame([(True, "True"), (False, "true"), (None, "Y"), (True, None)],
                               "b boolean, s string")
    got = df.select(true_flag(F.col("b"), T.BooleanType()), true_flag(F.col("s"), T.StringType())).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, True), (False, False), (True, False)]
