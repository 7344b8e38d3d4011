"""Calendar arithmetic that never depends on the session time zone.

All incident times are wall-clock values without a zone (TIMESTAMP_NTZ).  Casting
such a value to DATE or to text involves no zone, so a daylight-saving gap
cannot move a cursor and a date never slips to the previous day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NANOS_PER_DAY = 86_400_000_000_000


def calendar_date(col: Column, data_type: T.DataType | None = None) -> Column:
    """Calendar date of a zone-less timestamp, or of epoch nanoseconds held in a long."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        n = col.cast("long")
        days = ((n - F.pmod(n, F.lit(NANOS_PER_DAY))) / F.lit(NANOS_PER_DAY)).cast("int")
        return F.date_from_unix_date(days)
    if isinstance(data_type, T.TimestampType):
        col = col.cast(T.TimestampNTZType())
    return col.cast(T.DateType())


def weekday_sunday0(day: Column) -> Column:
    """Weekday number, Sunday 0 to Saturday 6."""
    return F.dayofweek(day) - 1


def whole_seconds(ts: Column) -> Column:
    """Cut a TIMESTAMP_NTZ down to whole seconds, by text so no zone is involved."""
    return F.substring(ts.cast("string"), 1, 19).cast(T.TimestampNTZType())


def cursor_text(ts: Column) -> Column:
    """The feed's timestamp text for a cursor: 'YYYY-MM-DDTHH:MM:SS.000'."""
    return F.concat(F.regexp_replace(F.substring(ts.cast("string"), 1, 19), " ", "T"), F.lit(".000"))


def feed_filter_text(ts: Column) -> Column:
    """The filter sent to the feed for a cursor; NULL when there is no cursor."""
    return F.when(
        ts.isNotNull(), F.concat(F.lit("updated_on >= '"), cursor_text(ts), F.lit("'"))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` (zone-less timestamps) as DOUBLE.

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval with no zone
    involved; its fields are summed exactly.  (``timestamp_diff`` would route
    the values through the session zone and lose an hour across a
    daylight-saving gap.)
    """
    interval = end - start
    secs = (
        F.extract(F.lit("DAY"), interval) * 86400
        + F.extract(F.lit("HOUR"), interval) * 3600
        + F.extract(F.lit("MINUTE"), interval) * 60
        + F.extract(F.lit("SECOND"), interval)
    )
    return secs.cast("double")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, as LONG (exact)."""
    interval = ts - F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    secs = (
        F.extract(F.lit("DAY"), interval) * 86400
        + F.extract(F.lit("HOUR"), interval) * 3600
        + F.extract(F.lit("MINUTE"), interval) * 60
        + F.extract(F.lit("SECOND"), interval)
    )
    return (secs * 1_000_000).cast("long")
