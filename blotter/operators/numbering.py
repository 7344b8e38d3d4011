"""Numbering sorted rows without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.config import shared_dir


def number_rows(df: DataFrame, order: Sequence[Column], column: str = "position") -> DataFrame:
    """Add the position of each row, from 0, when all rows are sorted by ``order``.

    The sort is range-partitioned, and its result is checkpointed, so that the
    numbers and the sizes of the partitions come from the same order.  A row's
    position is where its partition starts plus its place there.
    """
    shared_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_start"))
    place = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    # One row per partition.
    return (ordered.join(F.broadcast(starts), "_part")
            .withColumn(column, F.col("_start") + place).drop("_part", "_mid", "_start"))
