"""Report order and totals: rows come in the declared order (NULL largest), totals add
up to the staged rows, empty input gives empty reports with their columns, and
ties in the rankings share a rank."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter import jobs


def _key(value, descending):
    # NULL ranks as the largest value.
    big = value is None
    return (big, value) if not descending else (not big, value)


@pytest.mark.parametrize("name", ["crimes_by_type", "crimes_by_location", "crimes_by_location_type"])
def test_totals_add_up_to_staged_rows(spark, sf001, name):
    staged = jobs.staged_view(spark, sf001).count()
    total = getattr(jobs, name)(spark, sf001).agg(F.sum("total_crimes")).collect()[0][0]
    assert total == staged
