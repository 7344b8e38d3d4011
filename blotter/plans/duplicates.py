"""Probable double entries: different record IDs at the same block, of the same
type, reported within a few minutes of each other.

A band join on time without a cross product: each incident time falls in a
bucket as wide as the tolerance, so two times within the tolerance lie in the
same or in adjacent buckets.  One side is repeated into its neighbouring
buckets (three copies), the sides are equi-joined on (block, type, bucket),
and the exact time condition is checked on the candidates.  Only incidents of
the same block and type within one bucket width are ever compared, so the work
grows with the number of true near-coincidences, not with the square of a
block's incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import seconds_between
from blotter.functions.text import normalize_text
from blotter.operators.components import connected


def near_duplicate_incidents(raw: DataFrame, minutes: int = 10) -> DataFrame:
    """Pairs of distinct IDs at the same normalised block and type, within ``minutes``."""
    width = minutes * 60
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    base = raw.where(
        F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("primary_type").isNotNull()
    ).select(
        "id",
        normalize_text(F.col("block")).alias("block"),
        F.col("primary_type").alias("crime_type"),
        "date",
    ).where(F.col("block").isNotNull())
    base = base.withColumn(
        "bucket", F.floor(seconds_between(epoch, F.col("date")) / F.lit(width)).cast("long"))
    left = base.alias("l")
    right = base.withColumn(
        "bucket", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1))
    ).alias("r")
    pairs = left.join(
        right,
        (F.col("l.block") == F.col("r.block"))
        & (F.col("l.crime_type") == F.col("r.crime_type"))
        & (F.col("l.bucket") == F.col("r.bucket"))
        & (F.col("l.id") < F.col("r.id")),
    )
    gap = F.abs(seconds_between(F.col("l.date"), F.col("r.date")))
    close = pairs.where(gap <= width).select(
        F.col("l.id").alias("id_a"), F.col("r.id").alias("id_b"), F.col("l.block").alias("block"),
        F.col("l.crime_type").alias("crime_type"), F.floor(gap / 60).cast("int").alias("minutes_apart"),
    )
    return close.groupBy("id_a", "id_b").agg(
        F.min(F.struct("minutes_apart", "block", "crime_type")).alias("_m")
    ).select("id_a", "id_b", "_m.block", "_m.crime_type", "_m.minutes_apart")


def duplicate_incident_groups(raw: DataFrame) -> DataFrame:
    """Every distinct ID with its group: IDs joined by a shared case number or as probable double entries.

    ``group_id`` is the smallest ID of the group as text.  The IDs of one case are all
    linked to its smallest, so a case with many IDs needs no pairs among them.
    """
    ids = raw.where(F.col("id").isNotNull()).select(F.col("id").alias("crime_id")).distinct()
    cases = raw.dropna(subset=["id", "case_number"]).select("id", "case_number").distinct()
    smallest = cases.groupBy("case_number").agg(F.min("id").alias("b"))
    links = cases.join(smallest, "case_number").select(F.col("id").alias("a"), "b").unionByName(
        near_duplicate_incidents(raw).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    linked = connected(links).withColumnRenamed("node", "crime_id")
    groups = linked.groupBy("root").agg(F.min("crime_id").alias("group_id"), F.count("*").alias("group_size"))
    return ids.join(linked.join(groups, "root"), "crime_id", "left").select(
        "crime_id", F.coalesce("group_id", "crime_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
