"""The type-by-year report, kept current by a stream of feed corrections.

The raw table the report starts from and the feed are read as one stream: each
incident counts once, by its newest version, wherever that came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import epoch_micros
from blotter.functions.parse import parse_feed_timestamp, text_to_flag
from blotter.operators.aggregates import with_rate
from blotter.schemas import RAW_SCHEMA
from blotter.streaming.group_changes import CHANGE, ChangeTable, run_stream
from blotter.streaming.source import feed_stream, table_stream

GROUPS = ["crime_year", "crime_type", "arrest"]


def _versions(rows: DataFrame, updated: Column, source: int, run: Column, page: Column, arrest: Column) -> DataFrame:
    return rows.where(F.col("id").isNotNull() & updated.isNotNull()).select(
        "id", epoch_micros(updated).alias("version"), F.lit(source).alias("source"),
        run.alias("run_id"), page.alias("page_offset"), F.col("year").try_cast("int").alias("crime_year"),
        F.col("primary_type").alias("crime_type"), arrest.alias("arrest"))


def feed_versions(feed: DataFrame) -> DataFrame:
    return _versions(feed, parse_feed_timestamp(F.col("updated_on")), 1, F.col("run_id"),
                     F.col("page_offset"), text_to_flag(F.col("arrest")))


def raw_versions(raw: DataFrame) -> DataFrame:
    none = F.lit(None).cast("long")
    return _versions(raw, F.col("updated_on"), 0, none, none, F.col("arrest"))


def stream_type_year_counts(
    spark: SparkSession, feed_path: str, raw_path: str, table_root: str, checkpoint: str,
    max_files: int | None = 1,
) -> ChangeTable:
    """Run the stream over the raw table and every landed file; returns the table of counts."""
    versions = raw_versions(table_stream(spark, raw_path, RAW_SCHEMA)).unionByName(
        feed_versions(feed_stream(spark, feed_path, max_files)))
    return run_stream(versions, "id", GROUPS, table_root, checkpoint)


def latest_report(spark: SparkSession, table: ChangeTable) -> DataFrame:
    """Incidents, arrests and arrest rate per year and type, as of the last batch."""
    counts = table.read()
    if counts is None:
        counts = spark.createDataFrame([], f"crime_year int, crime_type string, arrest boolean, {CHANGE} long")
    report = counts.groupBy("crime_year", "crime_type").agg(
        F.sum(CHANGE).alias("total_crimes"),
        F.coalesce(F.sum(F.when(F.col("arrest"), F.col(CHANGE))), F.lit(0)).alias("total_arrests"))
    return with_rate(report, "total_arrests_pct", "total_arrests", "total_crimes")
