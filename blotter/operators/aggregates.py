"""Grouped counts, conditional counts and rates.

Every aggregate here is decomposable, so Spark plans it as a partial aggregate
before the shuffle and a final one after it: a hot key (one block holding a
tenth of all rows) is pre-counted inside each map task and costs one row per
task in the exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import exact_pct


def count_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    flags: Mapping[str, Column] | None = None,
    total: str = "total_crimes",
) -> DataFrame:
    """COUNT(*) per group plus one conditional count per flag.

    NULL keys form their own group, as in SQL.  ``flags`` maps an output name to
    a boolean column; a row counts when the column is true.
    """
    aggs = [F.count(F.lit(1)).alias(total)]
    for name, cond in (flags or {}).items():
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def with_rate(df: DataFrame, name: str, part: str, whole: str) -> DataFrame:
    """Add ``name`` = round(part * 100 / whole, 2), halves away from zero, exact."""
    return df.withColumn(name, exact_pct(F.col(part), F.col(whole)))


def sort_nulls_largest(df: DataFrame, *order: tuple[str, bool]) -> DataFrame:
    """Sort by (column, descending) pairs with NULL ranked as the largest value."""
    cols = [
        F.col(name).desc_nulls_first() if descending else F.col(name).asc_nulls_last()
        for name, descending in order
    ]
    return df.orderBy(*cols)
