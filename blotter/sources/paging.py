"""Dividing the records of the feed into pages.

``number_pages`` numbers pages by position, as a reader with offsets sees them.
``key_pages`` bounds pages by keys, so that records arriving meanwhile join a page
without moving any other record.  Neither sorts all records in one task, and no
page bound has to fit in the memory of one machine with all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.config import new_run_dir
from blotter.operators.numbering import number_rows

PAGE_SIZE = 20_000
#: The order in which the feed serves its records.
PAGE_ORDER = ("case_number", "id")


def _key(order: Sequence[str]) -> Column:
    """A record's key; structs compare field by field, nulls lowest."""
    return F.struct(*order)


def number_pages(
    df: DataFrame, order: Sequence[str] = PAGE_ORDER, page_size: int = PAGE_SIZE, column: str = "page_offset",
) -> DataFrame:
    """Add the offset of the page each record falls on when ordered by ``order``, nulls first."""
    numbered = number_rows(df, [F.col(c).asc_nulls_first() for c in order], "_position")
    return numbered.withColumn(column, F.col("_position") - F.col("_position") % page_size).drop("_position")


def page_starts(df: DataFrame, order: Sequence[str] = PAGE_ORDER, page_size: int = PAGE_SIZE) -> DataFrame:
    """The distinct keys (``start``) at which pages of ``page_size`` records start."""
    numbered = number_rows(df.select(_key(order).alias("start")), [F.col("start")])
    return numbered.where(F.col("position") % page_size == 0).select("start").distinct()


def key_pages(
    records: DataFrame, starts: DataFrame, order: Sequence[str] = PAGE_ORDER, column: str = "page_number",
) -> DataFrame:
    """Add the number of the page with the greatest start that is not above the record's key.

    Records below all starts are on the first page.  Records and starts are sorted
    together, so each partition has the few starts that fall into it and the number
    of those before it.
    """
    spark, folder = records.sparkSession, new_run_dir(records.sparkSession, "pages")
    marks = starts.select(F.col("start").alias("_key"), F.lit(True).alias("_start"))
    rows = records.select(_key(order).alias("_key"), F.lit(False).alias("_start"), "*")
    ordered = (rows.unionByName(marks, allowMissingColumns=True).orderBy("_key")
               .withColumn("_part", F.spark_partition_id()).checkpoint())
    held = ordered.groupBy("_part").agg(F.sort_array(F.collect_list(F.when(F.col("_start"), F.col("_key")))).alias("_starts"))
    before = F.sum(F.size("_starts")).over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # Written, so that Spark knows its size when it plans the join.
    held.select("_part", "_starts", F.coalesce(before, F.lit(0)).alias("_before")).write.parquet(folder)
    passed = F.size(F.filter("_starts", lambda start: start <= F.col("_key")))
    page = F.greatest(F.col("_before") + passed - 1, F.lit(0)).cast("long")
    return (ordered.where(~F.col("_start")).join(spark.read.parquet(folder), "_part")
            .select(*records.columns, page.alias(column)))
