"""Loading the feed into the raw table: prepare, full load, cursor, incremental upsert.

The raw table is a :class:`~blotter.sources.tables.SnapshotTable`: every load
writes a new snapshot and never the one it reads, and a snapshot becomes
visible only once it is completely written.  The merge marks in an extra column
which rows it inserted and updated.  Only scalars ever reach the driver: whether
the feed is empty, and the row counts of a run when asked for.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import feed_filter_text, whole_seconds
from blotter.functions.parse import parse_coordinate, parse_feed_timestamp, text_to_flag
from blotter.operators.merge import CHANGE, INSERTED, UPDATED, upsert
from blotter.schemas import DROPPED_REGION_FIELDS, LOADER_FIELDS, RAW_SCHEMA
from blotter.sources.run_table import RUN, RunTable
from blotter.sources.tables import SnapshotTable, path_exists

_DROPPED = {"location", *LOADER_FIELDS, *DROPPED_REGION_FIELDS}
_TIMESTAMPS = ("date", "updated_on")
_COORDINATES = ("latitude", "longitude")


def prepare_feed(feed: DataFrame, keep_loader_fields: bool = False) -> DataFrame:
    """Drop noise fields and parse timestamps and coordinates of feed records.

    Drops ``location``, the loader's fields and the computed-region codes known
    to be noise, whatever their case.  ``date``/``updated_on`` become
    TIMESTAMP_NTZ (NULL unless in the feed's layout), coordinates become DOUBLE
    (NULL for empty, non-numeric or NaN text).  All other fields stay text as
    received, flags included.  With ``keep_loader_fields`` the loader's
    ``run_id``, ``page_offset`` and ``fetched_at`` are kept as they are.
    """
    out = []
    for name in feed.columns:
        lowered = name.lower()
        if lowered in _DROPPED and not (keep_loader_fields and lowered in LOADER_FIELDS):
            continue
        col = F.col(f"`{name}`")
        if lowered in _TIMESTAMPS:
            col = parse_feed_timestamp(col)
        elif lowered in _COORDINATES:
            col = parse_coordinate(col)
        out.append(col.alias(lowered))
    return feed.select(*out)


def to_raw(prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepared records with the raw table's columns and types.

    Flags become boolean: 'true'/'false' in any case, anything else NULL.  A
    column the records lack is NULL.  Columns named in ``keep`` are carried
    along after the raw columns.
    """
    present = set(prepared.columns)
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name in ("arrest", "domestic"):
            cols.append(text_to_flag(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return prepared.select(*cols, *keep)


def _version_as_timestamp(raw: DataFrame, column: str = "updated_on") -> Column:
    """The version column as TIMESTAMP_NTZ; a long is read as epoch nanoseconds."""
    dtype = raw.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        micros = ((col - F.pmod(col, F.lit(1000))) / F.lit(1000)).cast("long")
        epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        return F.timestamp_add("MICROSECOND", micros, epoch)
    if isinstance(dtype, T.TimestampType):
        return col.cast(T.TimestampNTZType())
    return col


def high_watermark(raw: DataFrame) -> DataFrame:
    """One row: the newest update time cut to whole seconds, and the feed filter text."""
    newest = raw.agg(F.max(_version_as_timestamp(raw)).alias("newest"))
    return newest.select(
        whole_seconds(F.col("newest")).alias("watermark"),
        feed_filter_text(whole_seconds(F.col("newest"))).alias("feed_filter"),
    )


def watermark_value(raw: DataFrame) -> Column:
    """The watermark as a scalar subquery, evaluated once when the plan runs."""
    return high_watermark(raw).select("watermark").scalar()


def feed_filter(current: DataFrame | None) -> str | None:
    """The filter text to send to the feed for the next fetch (one scalar to the driver)."""
    if current is None:
        return None
    return high_watermark(current).select("feed_filter").first()[0]


def changed_since(prepared: DataFrame, watermark: Column) -> DataFrame:
    """Records updated at or after the watermark (inclusive); no cursor keeps all."""
    return prepared.where(watermark.isNull() | (F.col("updated_on") >= watermark))


class LoadResult:
    """Outcome of one load run.

    ``table`` is the new raw snapshot as read back.  The row counts are
    computed on first use: rows read from the feed, and the rows inserted and
    updated, which the merge marked in the snapshot it wrote.
    """

    def __init__(self, mode: str, table: DataFrame | None, version: int | None,
                 read: DataFrame | None = None):
        self.mode = mode
        self.table = None if table is None else table.drop(CHANGE)
        self.version = version
        self._read = read
        self._marked = table

    @cached_property
    def rows_read(self) -> int:
        return 0 if self._read is None else self._read.count()

    @cached_property
    def _changes(self) -> dict[str, int]:
        if self._marked is None or CHANGE not in self._marked.columns or self._read is None:
            return {}
        return {r[CHANGE]: r["count"] for r in self._marked.groupBy(CHANGE).count().collect()}

    @property
    def rows_inserted(self) -> int:
        return self.rows_read if self.mode == "full" else self._changes.get(INSERTED, 0)

    @property
    def rows_updated(self) -> int:
        return self._changes.get(UPDATED, 0)


def _empty_feed_result(target: SnapshotTable, mode: str) -> LoadResult:
    version = target.latest_version()
    table = target.read(version) if version is not None else None
    return LoadResult(mode, table, version)


def full_load(prepared: DataFrame, target: SnapshotTable) -> LoadResult:
    """Replace the raw table with every prepared record; repeats and NULL IDs kept.

    An empty feed leaves the previous table in place.
    """
    if prepared.isEmpty():
        return _empty_feed_result(target, "full")
    table = target.write(to_raw(prepared))
    return LoadResult("full", table, target.latest_version(), read=table)


def incremental_load(
    current: DataFrame, prepared: DataFrame, target: SnapshotTable, version: int | None = None
) -> LoadResult:
    """Upsert the records changed since the current table's watermark into a new snapshot.

    The records are written first, beside the table: they are parsed once, and Spark
    knows their size when it plans the merge, so a daily load does not shuffle the table.
    """
    received = SnapshotTable(target.spark, f"{target.root}_received")
    delta = received.write(to_raw(changed_since(prepared, watermark_value(current))))
    table = target.write(upsert(current, delta, mark=True), version)
    return LoadResult("incremental", table, target.latest_version(), read=delta)


def run_records(feed: DataFrame) -> DataFrame:
    """Feed records as the raw table has them, with the run that each belongs to."""
    return to_raw(prepare_feed(feed, keep_loader_fields=True), keep=("run_id",)).withColumnRenamed("run_id", RUN)


def run_cursors(current: DataFrame, records: DataFrame, newest: dt.datetime | None, runs: list[int]) -> list[dt.datetime | None]:
    """The cursor of each run: the newest update time in the table that the runs before leave.

    A run raises it to its newest record, but for records of keys that the table holds
    without any update time: those rows are never replaced.
    """
    undated = current.where(F.col("updated_on").isNull()).select("case_number").dropna().distinct()
    dated = current.where(F.col("updated_on").isNotNull()).join(undated, "case_number", "left_semi").select("case_number")
    fixed = undated.join(dated, "case_number", "left_anti")
    reached = {r[RUN]: r["newest"] for r in records.join(fixed, "case_number", "left_anti").groupBy(RUN).agg(
        F.max("updated_on").alias("newest")).collect()}
    cursors = []
    for run in runs:
        cursors.append(newest and newest.replace(microsecond=0))
        newest = max((t for t in (newest, reached.get(run)) if t), default=None)
    return cursors


def load_runs(feed: DataFrame, table: RunTable, log: SnapshotTable, keep: int | None = None) -> DataFrame:
    """Load every feed run not loaded yet, in run order; returns the table after the last.

    Each run takes its cursor from the table the run before left.  The log gets the
    cursor and the rows processed of each run.  Waiting runs are merged in one pass.
    With ``keep``, older snapshots expire; a load that fails removes nothing.
    """
    spark, loaded = table.spark, set(table.versions())
    waiting = sorted(r[0] for r in feed.select("run_id").distinct().collect() if r[0] not in loaded)
    while waiting:
        current = table.read()
        newest = current.agg(F.max("updated_on")).first()[0]
        # Without any update time there is no cursor, and what a run inserts decides on the next one.
        runs = waiting if newest else waiting[:1]
        waiting = waiting[len(runs):]
        records = run_records(feed.where(F.col("run_id").isin(runs)))
        cursors = spark.createDataFrame(
            list(zip(runs, run_cursors(current, records, newest, runs))), f"{RUN} long, cursor timestamp_ntz")
        changed = records.join(F.broadcast(cursors), RUN)
        table.commit_runs(changed_since(changed, F.col("cursor")).drop("cursor"), runs, keep)
        log.write_each(table.rows_processed_by_run(runs[-1]).join(cursors.withColumnRenamed(RUN, "run_id"), "run_id").select(
            "run_id", "cursor", "rows_read", "rows_inserted", "rows_updated", F.col("run_id").alias("run")), "run", runs)
        if keep is not None:
            table.expire(keep)
    return table.read()


def snapshot_summary(table: RunTable) -> DataFrame:
    """One row per snapshot there is: its rows, newest update time and whether a reader holds it."""
    spark, held = table.spark, table.in_use()
    found = spark.createDataFrame([], "run_id long, table_rows long, newest_updated_on timestamp_ntz, in_use boolean")
    for run_id in table.snapshots():
        found = found.unionByName(table.read(run_id).agg(
            F.lit(run_id).cast("long").alias("run_id"), F.count("*").alias("table_rows"),
            F.max("updated_on").alias("newest_updated_on"), F.lit(run_id in held).alias("in_use")))
    return found


def reconcile(table: DataFrame, latest: DataFrame) -> DataFrame:
    """Incidents that a raw table lacks, repeats or holds with another update time than the newest known."""
    held = table.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("crime_id")).agg(
        F.max("updated_on").alias("table_updated_on"), F.count("*").alias("table_rows"))
    newest = latest.select(F.col("id").alias("crime_id"), F.col("updated_on").alias("newest_updated_on"))
    same = (F.col("table_rows") == 1) & F.col("table_updated_on").eqNullSafe(F.col("newest_updated_on"))
    return newest.join(held, "crime_id", "left").where(~F.coalesce(same, F.lit(False))).select(
        "crime_id", "newest_updated_on", "table_updated_on",
        F.coalesce("table_rows", F.lit(0)).alias("table_rows"))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current raw table, or None when it does not exist or has no rows.

    A table that exists but cannot be read raises; it never triggers a full load.
    """
    if not path_exists(spark, path):
        return None
    current = spark.read.parquet(path)
    if current.isEmpty():
        return None
    return current.drop(CHANGE)


def current_table(
    spark: SparkSession, current_path: str, target: SnapshotTable, resume: bool = True
) -> DataFrame | None:
    """What the next load continues from: the newest result of earlier loads, or else the
    table at ``current_path``.  Without ``resume`` it is always the latter."""
    version = target.latest_version() if resume else None
    return read_current(spark, current_path if version is None else target.path_of(version))


def load_feed(
    spark: SparkSession, current_path: str, prepared: DataFrame, target: SnapshotTable,
    resume: bool = True,
) -> LoadResult:
    """Daily load: full when the raw table is missing or empty, otherwise incremental.

    Each load continues from the one before; see :func:`current_table`.
    """
    current = current_table(spark, current_path, target, resume)
    if current is None:
        return full_load(prepared, target)
    return incremental_load(current, prepared, target)


def rows_processed_report(
    spark: SparkSession, current: DataFrame, prepared: DataFrame
) -> DataFrame:
    """Rows read, inserted and updated by a full and by an incremental load, as a table.

    Computed as aggregates without writing anything: the full load inserts every
    record; the incremental load reads the records changed since the watermark.
    """
    full = prepared.agg(F.count(F.lit(1)).alias("rows_read")).select(
        F.lit("full").alias("mode"), "rows_read", F.col("rows_read").alias("rows_inserted"),
        F.lit(0).cast("long").alias("rows_updated"),
    )
    delta = changed_since(prepared, watermark_value(current))
    merged = upsert(current, to_raw(delta), mark=True)
    changes = merged.agg(
        F.count_if(F.col(CHANGE) == INSERTED).alias("rows_inserted"),
        F.count_if(F.col(CHANGE) == UPDATED).alias("rows_updated"),
    )
    rows_read = delta.agg(F.count(F.lit(1))).scalar()
    incremental = changes.select(
        F.lit("incremental").alias("mode"), rows_read.alias("rows_read"), "rows_inserted",
        "rows_updated",
    )
    return full.unionByName(incremental)
