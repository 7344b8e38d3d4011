"""Reading inputs and publishing tables as atomic snapshots.

Parquet has no MERGE and overwriting the folder being read destroys it, so a
table here is a folder of numbered snapshots ``v=<n>``.  A snapshot counts only
once Spark's committer has written its ``_SUCCESS`` marker; readers take the
newest committed one.  Writing a new version therefore never disturbs a reader,
and a run that fails half way leaves no visible trace.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)$")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (a file or a folder)."""
    return spark.read.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    fs, hpath = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove what the same run has written and no longer needs."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


class SnapshotTable:
    """A table published as numbered, atomically committed Parquet snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        fs, hroot = _hadoop_path(self.spark, self.root)
        if not fs.exists(hroot):
            return []
        found = []
        for status in fs.listStatus(hroot):
            match = _VERSION.match(status.getPath().getName())
            if match and status.isDirectory():
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(match.group(1)))
        return sorted(found)

    def latest_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def has_version(self, version: int) -> bool:
        return version in self.versions()

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        """Read one committed version, the newest by default.

        With a known ``schema`` no file footer has to be read to infer it.
        """
        if version is None:
            version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(version))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as a new snapshot and return it as read back from storage.

        Without an explicit version the next free number is taken.  A version
        that is already committed is not written again, which makes a replayed
        micro-batch or a retried run a no-op.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        elif self.has_version(version):
            return self.read(version)
        df.write.mode("overwrite").parquet(self.path_of(version))
        return self.read(version, df.schema)

    def write_each(self, df: DataFrame, column: str, versions: Sequence[int]) -> None:
        """Commit several new snapshots in one pass; ``column`` tells to which of them a row belongs.

        A snapshot that an interrupted pass left without its marker is replaced.
        """
        named = df.withColumn("v", F.format_string("%08d", column)).drop(column)
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(self.root)
        written = set(list_names(self.spark, self.root))
        for version in versions:
            path = self.path_of(version)
            if path.rpartition("/")[2] in written:
                touch(self.spark, f"{path}/_SUCCESS")
            else:  # no rows: an empty file still tells the columns
                self.spark.createDataFrame([], named.drop("v").schema).write.mode("overwrite").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view (no copy) and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish(df: DataFrame, name: str, kind: str, root: str | None = None) -> DataFrame:
    """Publish a model: ``kind`` 'view' registers a temporary view, 'table' commits a
    new snapshot of the table ``root/name`` (replacing the previous one for readers)."""
    if kind == "view":
        return publish_view(df, name)
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        return SnapshotTable(df.sparkSession, f"{root.rstrip('/')}/{name}").write(df)
    raise ValueError(f"unknown kind {kind!r}")
