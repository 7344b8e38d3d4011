"""Incidents per police district and incident day, kept current by a stream of corrections.

An incident counts by its version with the greatest update time (ties to the
later run, then the later page, then the greater district and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_date, epoch_micros
from blotter.functions.parse import parse_feed_timestamp
from blotter.streaming.group_changes import CHANGE, ChangeTable, run_stream
from blotter.streaming.source import feed_stream

GROUPS = ["police_district", "day"]


def feed_versions(feed: DataFrame) -> DataFrame:
    """The versions that feed records stand for; records without id or update time are none."""
    updated = parse_feed_timestamp(F.col("updated_on"))
    return feed.where(F.col("id").isNotNull() & updated.isNotNull()).select(
        "id", epoch_micros(updated).alias("version"), "run_id", "page_offset",
        F.col("district").alias("police_district"),
        calendar_date(parse_feed_timestamp(F.col("date"))).alias("day"))


def stream_district_daily_counts(
    spark: SparkSession, feed_path: str, table_root: str, checkpoint: str,
    max_files: int | None = 1,
) -> ChangeTable:
    """Run the counting stream over every landed file; returns the table of counts."""
    return run_stream(feed_versions(feed_stream(spark, feed_path, max_files)), "id", GROUPS, table_root, checkpoint)


def latest_counts(spark: SparkSession, table: ChangeTable) -> DataFrame:
    """The current counts, or an empty table when nothing has been counted yet."""
    counts = table.read()
    if counts is None:
        return spark.createDataFrame([], "police_district string, day date, incidents long")
    return counts.withColumnRenamed(CHANGE, "incidents")
