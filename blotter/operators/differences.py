"""Finding the rows in which two large tables differ, by digests of key ranges.

Keys are dealt into ranges by their hash.  Both tables give one digest per range,
and only the rows of ranges whose digests differ are compared one by one.  Tables
that agree almost everywhere are thus each read once, and hardly any rows are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a range on average.  With few, most ranges agree even if one row in a hundred differs;
#: digests stay small beside the rows, of which a large table has about one per range in a task anyway.
RANGE_ROWS = 4


def key_range(key: str, ranges: int) -> Column:
    """The range of a row's key."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(ranges)).cast("long")


def range_digests(df: DataFrame, key: str, columns: Sequence[str], ranges: int) -> DataFrame:
    """``range`` and ``digest``, which does not depend on the order of rows."""
    # A null leaves a hash as it is, so which columns are null is hashed too.
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    summed = F.struct(F.count("*"), F.bit_xor(row), F.sum(row.cast("decimal(20,0)")))
    return df.groupBy(key_range(key, ranges).alias("range")).agg(summed.alias("digest"))


def differing_ranges(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str], ranges: int) -> DataFrame:
    """Every ``range`` in which the two tables do not hold the same rows equally often."""
    both = range_digests(left, key, columns, ranges).join(
        range_digests(right, key, columns, ranges).withColumnRenamed("digest", "other"), "range", "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("range")
