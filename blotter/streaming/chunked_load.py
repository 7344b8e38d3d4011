"""Chunked load of the feed as a stream: each run is applied as its own upsert.

The stream lands arriving records, a bounded number of files at a time, as
snapshots named after the micro-batch, so a batch replayed after a restart lands
nothing twice.  A run may arrive as any number of files: only when every file
there is has landed are the new runs applied, in one pass but as if one after the other
in increasing ``run_id``.  Each run has its own snapshot and the next run merges into
the table it left, so stopping and restarting anywhere gives the same final table.  A file that brings records for
a run already applied raises an error and is not landed; nothing is lost without
notice.  There is no event-time watermark: a correction to an incident of any
age is applied.

Every version of a row is written once, however many runs wait; see
:class:`~blotter.sources.run_table.RunTable`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import ingest
from blotter.schemas import FEED_SCHEMA
from blotter.sources.run_table import RunTable
from blotter.sources.tables import SnapshotTable
from blotter.streaming.source import feed_stream


def _runs(records: DataFrame) -> list[int]:
    return sorted(r[0] for r in records.select("run_id").distinct().collect() if r[0] is not None)


def land(batch: DataFrame, batch_id: int, landed: SnapshotTable, table: RunTable) -> None:
    """Keep a micro-batch's records until their runs are complete."""
    if landed.has_version(batch_id):
        return
    last = table.latest_version()
    late = [run for run in _runs(batch) if last is not None and run <= last]
    if late:
        raise ValueError(
            f"records of feed runs {late} arrived after run {last} was applied; "
            "runs must arrive whole and in increasing order")
    landed.write(batch, version=batch_id)


def apply_runs(records: DataFrame, table: RunTable) -> list[int]:
    """Upsert each run not yet applied into the table, in run order; returns runs applied."""
    committed, last = table.versions(), table.latest_version()
    applied = [run for run in _runs(records) if run not in committed]
    if applied and last is not None and applied[0] < last:
        raise ValueError(f"feed run {applied[0]} arrived after run {last} was applied; "
                         "runs must be applied in increasing order")
    if applied:
        table.commit_runs(ingest.run_records(records.where(F.col("run_id").isin(applied))), applied)
    return applied


def stream_load(
    spark: SparkSession,
    feed_path: str,
    initial: Callable[[], DataFrame],
    table_root: str,
    checkpoint: str,
    max_files: int | None = 1,
) -> RunTable:
    """Apply every landed feed run to the raw table; returns the table.

    ``initial`` gives the raw table before the first run.  The stream runs
    until every file there is has landed; started again later, it resumes from
    its checkpoint with the files that arrived since.
    """
    table = RunTable(spark, table_root, initial)
    landed = SnapshotTable(spark, f"{table_root}_landed")
    query = (
        feed_stream(spark, feed_path, max_files)
        .writeStream.foreachBatch(lambda batch, batch_id: land(batch, batch_id, landed, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = landed.versions()
    if versions:
        records = spark.read.schema(FEED_SCHEMA).parquet(*map(landed.path_of, versions))
        apply_runs(records, table)
    return table
