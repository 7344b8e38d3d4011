"""Exact percentages.

Rates are rounded to two places, halves away from zero, from the exact
quotient.  Doing it on doubles gives 201 * 100 / 20000 = 1.0049999... and so
1.0 instead of 1.01; integer arithmetic avoids that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(num: Column, den: Column) -> Column:
    """Integer division of non-negative longs, exact (no floating point)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def exact_pct(part: Column, whole: Column) -> Column:
    """round(part * 100 / whole, 2) as DOUBLE, halves away from zero; NULL when whole is 0 or NULL.

    Computed as sign(part) * floor((|part| * 20000 + whole) / (2 * whole)) / 100 in
    longs, which is the exactly rounded value for a positive whole.
    """
    p = part.cast("long")
    w = whole.cast("long")
    scaled = F.signum(p).cast("long") * _floor_div(F.abs(p) * 20000 + w, w * 2)
    return F.when(w > 0, scaled.cast("double") / 100.0)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(col), col)
