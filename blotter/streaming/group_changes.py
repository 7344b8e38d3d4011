"""Counting keyed records by group as a stream, by differences.

Each record has one newest version, and that version belongs to a group.  When a
micro-batch brings a newer one that belongs elsewhere, one leaves the old group and
one joins the new, and only those differences are written.  The counts are the sums
of all differences, which are folded into totals now and then.

Micro-batches only store the newest version that they have of each record.  Once
everything that has landed is stored, the differences of all new batches are found
together: the versions stored earlier are read once, however many batches there are.

Versions and differences are stored by micro-batch.  A batch replayed after a restart
finds its versions stored, and one whose differences are stored is not compared again,
so nothing counts twice.  There is no event-time watermark: a record of any age may
change its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import SnapshotTable

CHANGE = "change"
BATCH = "batch"


class VersionTable:
    """The versions of keyed records by micro-batch, and the newest of each record up to some batch.

    All columns but ``key`` order the versions of a record, nulls lowest, and the greatest is in force.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, groups: Sequence[str], fold_every: int = 50):
        self.spark, self.key, self.groups, self.fold_every = spark, key, list(groups), fold_every
        self.received = SnapshotTable(spark, f"{root}/versions")
        self.folded = SnapshotTable(spark, f"{root}/newest")

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.max("version").alias("version"))

    def receive(self, versions: DataFrame, batch_id: int) -> None:
        """Store the newest version that a batch has of each record, once."""
        if not self.received.has_version(batch_id):
            names = [name for name in versions.columns if name != self.key]
            self.received.write(self._newest(versions.select(self.key, F.struct(*names).alias("version"))), batch_id)

    def _earlier(self, batch_id: int) -> DataFrame | None:
        """Versions from before a batch, the newest of each record among them; None if there are none."""
        folded = max((v for v in self.folded.versions() if v < batch_id), default=-1)
        paths = [self.received.path_of(v) for v in self.received.versions() if folded < v < batch_id]
        if folded >= 0:
            paths.append(self.folded.path_of(folded))
        if not paths:
            return None
        earlier = self.spark.read.parquet(*paths)
        if batch_id - 1 - folded >= self.fold_every:
            return self.folded.write(self._newest(earlier), batch_id - 1)
        return earlier

    def differences(self, batches: Sequence[int]) -> DataFrame:
        """``groups``, ``change`` and ``batch`` for stored batches that follow one another.

        The change is -1 for each record that leaves a group and 1 for each that joins one.
        """
        paths, first = [self.received.path_of(v) for v in batches], min(batches)
        new = self.spark.read.option("basePath", self.received.root).parquet(*paths).withColumnRenamed("v", BATCH)
        earlier, versions = self._earlier(first), new
        if earlier is not None:
            held = self._newest(earlier.join(new.select(self.key), self.key, "left_semi"))
            versions = new.unionByName(held.withColumn(BATCH, F.lit(first - 1)))
        # A record has one row per batch, so no task gets many of one record.
        past = Window.partitionBy(self.key).orderBy(BATCH, F.desc("version"))
        moves = versions.select(
            BATCH, F.max("version").over(past.rowsBetween(Window.unboundedPreceding, -1)).alias("held"),
            F.max("version").over(past.rowsBetween(Window.unboundedPreceding, 0)).alias("version"))
        left, joined = (F.struct(*[F.col(f"{version}.{group}").alias(group) for group in self.groups])
                        for version in ("held", "version"))
        change = [F.struct(*[place[group].alias(group) for group in self.groups], F.lit(n).cast("long").alias(CHANGE))
                  for place, n in ((joined, 1), (left, -1))]
        return moves.where((F.col(BATCH) >= first) & (F.col("held").isNull() | (left != joined))).select(
            F.inline(F.when(F.col("held").isNull(), F.array(change[0])).otherwise(F.array(*change))), BATCH)

    def add(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Store one batch; returns its differences, ``groups`` and ``change``."""
        self.receive(versions, batch_id)
        return self.differences([batch_id]).drop(BATCH)


class ChangeTable:
    """Counts by group, kept as differences per micro-batch and totals up to some batch."""

    def __init__(self, spark: SparkSession, root: str, groups: Sequence[str], fold_every: int = 50):
        self.spark, self.groups, self.fold_every = spark, list(groups), fold_every
        self.changes = SnapshotTable(spark, f"{root}/changes")
        self.totals = SnapshotTable(spark, f"{root}/totals")

    def _sum(self, rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by, *self.groups).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)

    def add(self, differences: DataFrame, batch_id: int) -> None:
        """Store a batch's differences, once."""
        if not self.changes.has_version(batch_id):
            self.add_batches(differences.withColumn(BATCH, F.lit(batch_id)), [batch_id])

    def add_batches(self, differences: DataFrame, batches: Sequence[int]) -> None:
        """Store the differences of new batches; ``batch`` tells them apart."""
        self.changes.write_each(self._sum(differences, BATCH), BATCH, batches)
        folded = self.totals.latest_version()
        if max(batches) - (-1 if folded is None else folded) >= self.fold_every:
            self.totals.write(self.read(), max(batches))

    def read(self) -> DataFrame | None:
        """``groups`` and ``change``, now the number of records in each group; None before the first batch."""
        folded = self.totals.latest_version()
        paths = [self.changes.path_of(v) for v in self.changes.versions() if folded is None or v > folded]
        if folded is not None:
            paths.append(self.totals.path_of(folded))
        return self._sum(self.spark.read.parquet(*paths)) if paths else None


def run_stream(versions: DataFrame, key: str, groups: Sequence[str], root: str, checkpoint: str) -> ChangeTable:
    """Count a stream of versions over everything that has landed; returns the table of counts."""
    spark = versions.sparkSession
    table, held = ChangeTable(spark, root, groups), VersionTable(spark, root, key, groups)
    if table.changes.exists() and not held.received.exists():
        raise ValueError(f"the counts under {root} were kept without their versions; count again in a new folder")
    query = (versions.writeStream.foreachBatch(held.receive)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    counted = table.changes.latest_version()
    new = [v for v in held.received.versions() if counted is None or v > counted]
    if new:
        table.add_batches(held.differences(new), new)
    return table
