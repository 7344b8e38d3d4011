"""Profiles of the feed's columns by run, and how far each run's values shifted.

A profile is small however large the run is, and profiles can be merged:

* ``sketch`` estimates the number of distinct values.
* ``points`` are values in order, each with the number of rows above the point before
  it.  They lie so close that no more than one row in ``POINTS`` is between two of
  them, unless it holds a point's own value.  Up to ``POINTS`` distinct values are
  all kept, and the profile is then ``complete``: its counts are exact.

Every task condenses its own rows, so a large run is spread over many tasks, and only
points are shuffled.  Rows are condensed three times at most (by batch, by task and by
run), which moves a share of rows by less than ``3 / POINTS``.  Profiles of different
runs are compared without condensing them again, so the error doesn't grow with the
number of runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.config import ship_package
from blotter.sources.tables import SnapshotTable

POINTS = 250
#: Sketches of 2 ** 15 registers are wrong by 0.6 % on average.
SKETCH_BITS = 15
_POINTS_TYPE = "run_id long, column_name string, texts array<string>, counts array<long>, complete boolean"


def condense(texts: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray, bool]:
    """Points for counted texts, which may repeat, and whether all distinct texts were kept."""
    coded = texts.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()  # of UTF-8 bytes, which is that of code points
    totals = np.bincount(coded.indices.to_numpy(), counts, len(order)).astype(np.int64)[order]
    kept = np.arange(len(order))
    if len(order) > POINTS:
        upto = totals.cumsum()
        kept = np.flatnonzero(np.diff(upto * POINTS // upto[-1], prepend=0))
    upto = totals.cumsum()[kept]
    return coded.dictionary.take(pa.array(order[kept])), np.diff(upto, prepend=0), len(kept) == len(order)


def _merge(parts: list[tuple[pa.Array, np.ndarray, bool]]) -> tuple[pa.Array, np.ndarray, bool]:
    texts, counts, complete = zip(*parts)
    merged = condense(pa.concat_arrays(texts), np.concatenate(counts))
    return *merged[:2], merged[2] and all(complete)


def _rows(profiles: dict[tuple[int, str], tuple[pa.Array, np.ndarray, bool]]) -> pa.RecordBatch:
    keys = list(profiles)
    return pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.string()),
         pa.array([profiles[k][0].to_pylist() for k in keys], pa.list_(pa.string())),
         pa.array([profiles[k][1] for k in keys], pa.list_(pa.int64())),
         pa.array([profiles[k][2] for k in keys], pa.bool_())],
        ["run_id", "column_name", "texts", "counts", "complete"])


def _condense_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Points by run and column for the rows of one task; the first column is the run."""
    parts = defaultdict(list)
    for batch in batches:
        for run in batch.column(0).unique():
            rows = batch.filter(pc.equal(batch.column(0), run))
            for name, column in zip(rows.schema.names[1:], rows.columns[1:]):
                texts = column.drop_null()
                if len(texts):
                    parts[run.as_py(), name].append(condense(texts, np.ones(len(texts), np.int64)))
    yield _rows({key: _merge(found) for key, found in parts.items()})


def _condense_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One profile for each run and column, from those of all tasks."""
    for batch in batches:
        yield _rows({(run.as_py(), name.as_py()): _merge([
            (part["texts"].values, part["counts"].values.to_numpy(), part["complete"].as_py()) for part in parts])
            for run, name, parts in zip(*batch.columns)})


def profile(feed: DataFrame) -> DataFrame:
    """One profile per ``run_id`` and text column of the feed."""
    ship_package(feed.sparkSession)
    columns = [f.name for f in feed.schema if isinstance(f.dataType, T.StringType)]
    measures = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}.nulls").alias("null_records"), F.col(f"{c}.sketch").alias("sketch"))
        for c in columns])).alias("measure")
    measured = (feed.groupBy("run_id").agg(F.count("*").alias("records"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.hll_sketch_agg(c, SKETCH_BITS).alias("sketch")).alias(c)
        for c in columns]).select("run_id", "records", measures).select("run_id", "records", "measure.*"))
    points = (feed.select("run_id", *columns).mapInArrow(_condense_rows, _POINTS_TYPE)
              .groupBy("run_id", "column_name").agg(F.collect_list(F.struct("texts", "counts", "complete")).alias("parts"))
              .mapInArrow(_condense_tasks, _POINTS_TYPE))
    return measured.join(points, ["run_id", "column_name"], "left")  # a column of nulls has no points


def save(table: SnapshotTable, profiles: DataFrame) -> DataFrame:
    """Keep profiles for comparison with later runs; a run that was profiled before gets the new ones."""
    if table.exists():
        profiles = profiles.unionByName(table.read().join(profiles.select("run_id").distinct(), "run_id", "left_anti"))
    return table.write(profiles)


def _compare(profiles: pd.DataFrame) -> pd.DataFrame:
    """``shift`` and exact distinct counts, where known, for the profiles of one column."""
    profiles = profiles.sort_values("run_id")
    parts = [([], []) if texts is None else (texts, counts) for texts, counts in zip(profiles["texts"], profiles["counts"])]
    places = {text: i for i, text in enumerate(sorted({text for texts, _ in parts for text in texts}))}
    earlier, all_complete, out = np.zeros(len(places), np.int64), True, []
    for run, name, complete, (texts, counts) in zip(profiles["run_id"], profiles["column_name"], profiles["complete"], parts):
        now = np.zeros(len(places), np.int64)
        now[[places[text] for text in texts]] = counts
        complete = complete is None or bool(complete)  # without values there is nothing to leave out
        shift = None
        if now.any() and earlier.any():
            shift = float(np.abs(now.cumsum() / now.sum() - earlier.cumsum() / earlier.sum()).max())
        earlier += now
        all_complete &= complete
        out.append((run, name, len(texts) if complete else None, np.count_nonzero(earlier) if all_complete else None, shift))
    return pd.DataFrame(out, columns=["run_id", "column_name", "exact", "exact_to_date", "shift"]).astype(
        {"exact": "Int64", "exact_to_date": "Int64", "shift": "Float64"})


def drift(profiles: DataFrame) -> DataFrame:
    """Each run's profile in figures, and its ``shift`` from all earlier runs.

    The shift is the greatest difference between the shares of values at or below any
    text.  It is null where either side has no values.  The profiles of one column are
    compared in one task: they grow with the number of runs, not of records.
    """
    ship_package(profiles.sparkSession)
    compared = profiles.select("run_id", "column_name", "texts", "counts", "complete").groupBy("column_name").applyInPandas(
        _compare, "run_id long, column_name string, exact long, exact_to_date long, shift double")
    so_far = Window.partitionBy("column_name").orderBy("run_id")
    estimated = profiles.select("run_id", "column_name", "records", "null_records",
                                F.hll_sketch_estimate("sketch").alias("distinct_values"),
                                F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_to_date"))
    return estimated.join(compared, ["run_id", "column_name"]).select(
        "run_id", "column_name", "records", "null_records", F.coalesce("exact", "distinct_values").alias("distinct_values"),
        F.coalesce("exact_to_date", "distinct_to_date").alias("distinct_to_date"), "shift")
