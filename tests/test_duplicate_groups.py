"""Groups of duplicate incidents, against following all links one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter import jobs
from blotter.plans import duplicates
from blotter.plans.sql import reference_sql
from tests.oracle import duckdb_rows

RAW = "id string, case_number string, date timestamp_ntz, block string, primary_type string"


def expected_groups(ids, links):
    groups = {i: {i} for i in ids}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    return {(i, min(group), len(group)) for i, group in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_equal_those_of_single_links(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    ids = [r[0] for r in duckdb_rows(path, "SELECT DISTINCT id FROM crime_info WHERE id IS NOT NULL")[1]]
    same_case = duckdb_rows(path, "SELECT DISTINCT a.id, b.id FROM crime_info a JOIN crime_info b USING (case_number) "
                                  "WHERE a.id < b.id")[1]
    near = [r[:2] for r in duckdb_rows(path, reference_sql("near_duplicate_incidents"))[1]]
    found = jobs.duplicate_incident_groups(spark, path).collect()
    assert {tuple(r) for r in found} == expected_groups(ids, same_case + near)
    assert len(found) == len(ids)


def test_chains_and_rows_without_links(spark):
    # Made-up records: a chain through two cases and a double entry, and others that share only nulls.
    noon = dt.datetime(2025, 1, 1, 12)
    rows = [("9", "A", noon, "X ST", "THEFT"), ("10", "A", None, None, None), ("10", "B", None, None, None),
            ("8", "B", None, None, None), ("7", None, noon + dt.timedelta(minutes=10), " x  st", "THEFT"),
            ("6", None, None, None, None), ("5", None, None, None, None), ("6", None, None, None, None),
            (None, "A", noon, "X ST", "THEFT"), ("a", "b", None, None, None), ("A", "B ", None, None, None)]
    found = duplicates.duplicate_incident_groups(spark.createDataFrame(rows, RAW)).collect()
    assert sorted(map(tuple, found)) == [("10", "10", 4), ("5", "5", 1), ("6", "6", 1), ("7", "10", 4), ("8", "10", 4),
                                         ("9", "10", 4), ("A", "A", 1), ("a", "a", 1)]


def test_no_rows(spark):
    assert duplicates.duplicate_incident_groups(spark.createDataFrame([], RAW)).collect() == []
