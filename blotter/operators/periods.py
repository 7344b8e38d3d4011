"""Time-series operators: change against the previous period, gap filling and
trailing windows.

All of them work on series that were aggregated first (one row per group and
day, month or year), so a window partition holds at most one row per period of
one group, never raw incidents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import exact_pct


def period_change(
    df: DataFrame,
    period: str,
    measure: str,
    partition: Sequence[str] = (),
    prev: str = "prev_year_crimes",
    change: str = "yoy_change",
    change_pct: str = "yoy_change_pct",
) -> DataFrame:
    """Compare each period with the previous period present (not period - 1).

    The first period of each partition gets NULLs; the percentage is NULL when
    the previous value is 0.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(period).asc())
    return (
        df.withColumn(prev, F.lag(measure).over(w))
        .withColumn(change, F.col(measure) - F.col(prev))
        .withColumn(change_pct, exact_pct(F.col(change), F.col(prev)))
    )


def running_total(
    df: DataFrame, partition: Sequence[str], order: str, measure: str, name: str
) -> DataFrame:
    """Cumulative sum of ``measure`` within each partition, in ``order``."""
    w = (
        Window.partitionBy(*partition)
        .orderBy(F.col(order).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(measure).over(w))


def day_number(day: Column) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    return F.unix_date(day)


def expand_days(
    keys: DataFrame, start: Column, end: Column, day: str = "day"
) -> DataFrame:
    """One row per key row and every day from ``start`` to ``end`` inclusive.

    The calendar is generated inside each task with ``sequence`` + ``explode``;
    no join with a calendar table is needed.
    """
    return keys.withColumn(day, F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))))


def expand_months(
    keys: DataFrame, start: Column, end: Column, month: str = "month"
) -> DataFrame:
    """One row per key row and every month start from ``start`` to ``end`` inclusive."""
    return keys.withColumn(
        month, F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    )


def trailing_range_sum(
    df: DataFrame,
    partition: Sequence[str],
    position: Column,
    measure: str,
    width: int,
    name: str,
) -> DataFrame:
    """Sum of ``measure`` over positions p - width + 1 .. p of the same partition.

    A range frame, so missing positions count as zero without being filled.
    """
    w = (
        Window.partitionBy(*partition)
        .orderBy(position)
        .rangeBetween(-(width - 1), Window.currentRow)
    )
    return df.withColumn(name, F.sum(measure).over(w))
