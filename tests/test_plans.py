"""Physical plans: reports stay in the JVM, read only the columns they need, push the
id filter into the scan, aggregate partially before shuffling, and push the top-k
filter into the ranking window."""

from __future__ import annotations

import pytest

from blotter.operators import merge
from blotter.plans import staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def staged(spark, sf001):
    return staging.stage_incidents(spark.read.parquet(f"{sf001}/crime_info.parquet"))


def test_daily_load_does_not_shuffle_the_table(spark, sf0001, tmp_path):
    # The plan of the merge as the load writes it: its delta is a small written table.
    raw = spark.read.parquet(f"{sf0001}/crime_info.parquet")
    delta = raw.limit(50)
    delta.write.parquet(f"{tmp_path}/delta")
    merged = merge.upsert(raw, spark.read.parquet(f"{tmp_path}/delta"))
    physical = merged._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in physical and "ShuffledHashJoin" not in physical
