"""Months in which the level of a monthly series changed for good.

A series is divided into segments so that the squared differences from the
segments' means, plus a fixed price for each segment, are least.  The price is a
share of the differences from the mean of the whole series, so it asks as much of a
rare type as of a common one.  Segments have a least length, which keeps seasons
and single odd months from becoming levels of their own.

Spark counts the months; what is left is one row per series, as long as there are
months, and each is divided in the task that holds it.  Whole-number arithmetic
makes equal costs equal.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from blotter.config import ship_package

LEAST_MONTHS = 12
PRICE = Fraction(1, 20)


def segment_starts(counts: Sequence[int], least: int = LEAST_MONTHS, price: Fraction = PRICE) -> list[int]:
    """Where the segments of the cheapest division start.

    At equal cost the fewest segments win, then the earliest starts.
    """
    n = len(counts)
    sums, squares = [0, *accumulate(counts)], [0, *accumulate(c * c for c in counts)]

    def spread(start: int, end: int) -> Fraction:
        total = sums[end] - sums[start]
        return squares[end] - squares[start] - Fraction(total * total, end - start)

    each = price * spread(0, n)
    # The cheapest division from a month on: its cost, its segments, and where the next one starts.
    best: dict[int, tuple[Fraction, int, int]] = {n: (Fraction(0), 0, n)}
    for start in range(n - min(least, n), -1, -1):
        ends = [end for end in range(start + least, n + 1) if end in best] or [n]
        best[start] = min((spread(start, end) + each + best[end][0], 1 + best[end][1], end) for end in ends)
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def monthly_series(staged: DataFrame) -> DataFrame:
    """``crime_type``, ``first`` (the first month of any type) and ``counts`` of every month from there on."""
    dated = staged.where(F.col("crime_date").isNotNull())
    monthly = dated.groupBy("crime_type", F.trunc("crime_date", "month").alias("month")).agg(F.count("*").alias("n"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.sequence("first", "last", F.expr("interval 1 month"))
    counted = monthly.groupBy("crime_type").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("held"))
    return counted.crossJoin(F.broadcast(span)).select(  # one row
        "crime_type", "first", F.transform(months, lambda m: F.coalesce(F.col("held")[m], F.lit(0))).alias("counts"))


@F.pandas_udf(ArrayType(IntegerType()))
def _starts(series: pd.Series) -> pd.Series:
    return series.map(lambda counts: segment_starts([int(c) for c in counts]))


def type_change_points(staged: DataFrame) -> DataFrame:
    """Each crime type's levels: the months they lasted and their mean count."""
    ship_package(staged.sparkSession)
    found = monthly_series(staged).withColumn("starts", _starts("counts"))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("counts")))
    levels = found.select("*", F.explode(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"))).alias("level"))
    held = F.slice("counts", F.col("level.start") + 1, F.col("level.end") - F.col("level.start"))
    total = F.aggregate(held, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return levels.select(
        "crime_type", F.add_months("first", F.col("level.start")).alias("segment_start"),
        F.add_months("first", F.col("level.end") - 1).alias("segment_end"), (total / F.size(held)).alias("monthly_mean"))
