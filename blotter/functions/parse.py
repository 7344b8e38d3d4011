"""Parsing of the feed's text fields into typed values.

Each parser turns bad input into NULL instead of failing the job, because one
malformed record must not stop a daily load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The feed's timestamp layout: date, 'T', time, optional fraction of 1-6 digits.
FEED_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Decimal text accepted for coordinates: optional sign, digits, optional fraction
# or exponent.  Anything else (including 'NaN' and 'Infinity') is not a number.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_feed_timestamp(col: Column) -> Column:
    """Feed timestamp text to TIMESTAMP_NTZ; other layouts and impossible dates give NULL."""
    return F.when(col.rlike(FEED_TIMESTAMP_PATTERN), col.try_cast(T.TimestampNTZType()))


def parse_coordinate(col: Column) -> Column:
    """Decimal text to DOUBLE; NULL, empty, non-numeric text and NaN give NULL."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast(T.DoubleType()))


def text_to_flag(col: Column) -> Column:
    """'true'/'false' in any case to a boolean; anything else (NULL included) to NULL."""
    lowered = F.lower(col)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def valid_flag_text(col: Column) -> Column:
    """True when the text is 'true' or 'false' ignoring case."""
    return F.coalesce(F.lower(col).isin("true", "false"), F.lit(False))


def true_flag(col: Column, data_type: T.DataType | None = None) -> Column:
    """True only for a true flag; false and NULL give false.

    A text flag counts as true only when it reads 'true' ignoring case.
    """
    if isinstance(data_type, T.StringType):
        return F.coalesce(F.lower(col) == "true", F.lit(False))
    return F.coalesce(col == F.lit(True), F.lit(False))
