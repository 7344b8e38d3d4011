"""Restoring what daily loads missed.

A load fetches what was updated since its cursor, so a record that arrives late
with an earlier update time is never loaded.  The repair compares the raw table with
the newest known version of every incident, by digests first, and puts every
incident that differs right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.differences import RANGE_ROWS, differing_ranges, key_range
from blotter.sources.tables import SnapshotTable

KEPT, ADDED, REPLACED = "kept", "added", "replaced"


def repair(table: DataFrame, newest: DataFrame, differing: DataFrame, ranges: int) -> DataFrame:
    """The table with every incident of ``newest`` in exactly one row, equal to it; ``repair`` tells what was done.

    ``differing`` names the key ranges to look at.  Rows without an id, or of incidents
    without a known version, stay.
    """
    columns = table.columns

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        tagged = df.withColumn("range", key_range("id", ranges))
        return tagged.join(differing, "range", "left_semi"), tagged.join(differing, "range", "left_anti")

    doubtful, fine = split(table.where(F.col("id").isNotNull()))
    row = F.struct(*columns)
    held = doubtful.groupBy("id").agg(F.count("*").alias("_rows"), F.any_value(row).alias("_held"))
    known = split(newest)[0].select(*columns)
    done = (F.when(F.col("_rows").isNull(), ADDED)
            .when((F.col("_rows") == 1) & F.col("_held").eqNullSafe(row), KEPT).otherwise(REPLACED))
    put_right = known.join(held, "id", "left").select(*columns, done.alias("repair"))
    unknown = doubtful.join(known.select("id"), "id", "left_anti")
    untouched = fine.unionByName(unknown).select(*columns).unionByName(table.where(F.col("id").isNull()))
    return untouched.withColumn("repair", F.lit(KEPT)).unionByName(put_right)


def repair_table(table: DataFrame, newest: DataFrame, root: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Write the repaired table as a new snapshot, and how many incidents were added and replaced.

    The newest versions and the ranges that differ are written first, so that Spark
    knows their size when it plans the repair.
    """
    spark = table.sparkSession
    newest = SnapshotTable(spark, f"{root}/newest").write(newest.select(*table.columns))
    ranges = newest.count() // range_rows + 1
    found = differing_ranges(table.where(F.col("id").isNotNull()), newest, "id", table.columns, ranges)
    differing = SnapshotTable(spark, f"{root}/differing").write(found)
    repaired = SnapshotTable(spark, f"{root}/raw").write(repair(table, newest, differing, ranges))
    SnapshotTable(spark, f"{root}/log").write(repaired.agg(
        F.count_if(F.col("repair") == ADDED).alias("added"), F.count_if(F.col("repair") == REPLACED).alias("replaced")))
    return repaired
