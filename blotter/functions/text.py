"""Spelling normalisation for free-text keys such as blocks and kinds of place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(col: Column) -> Column:
    """Trim outer white space, collapse inner runs to one space, upper-case all letters.

    ``upper`` follows Unicode rules, so accented letters are upper-cased too.
    NULL stays NULL.
    """
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))
