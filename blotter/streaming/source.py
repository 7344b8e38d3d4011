"""The feed as a stream of landed files.

Each daily run lands its records as Parquet files; the stream picks them up in
arrival order, ``max_files`` per micro-batch, with the feed's declared schema
(no inference).  A single file is watched through its folder with a file-name
filter, since a streaming source needs a folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.schemas import FEED_SCHEMA
from blotter.sources.tables import _hadoop_path


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the rows that land at ``path`` (a folder, or one Parquet file)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, max_files: int | None = 1) -> DataFrame:
    """Stream the feed records landed at ``path``."""
    return table_stream(spark, path, FEED_SCHEMA, max_files)
