"""Validating feed records as they stream in.

Two streaming queries read the landed feed: one writes the bad records with
the names of the rules they break to a quarantine folder, the other the good
records to a clean folder.  Both use Spark's file sink, whose commit log makes
every micro-batch land exactly once even across restarts; readers of a sink
folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.feed_audit import record_problems
from blotter.streaming.source import feed_stream

QUARANTINE_COLUMNS = ["id", "case_number", "run_id", "page_offset", "problems"]


def stream_quarantine(
    spark: SparkSession, feed_path: str, root: str, max_files: int | None = 1
) -> tuple[str, str]:
    """Route every landed record to ``root/clean`` or ``root/quarantine``; returns both paths."""
    checked = record_problems(feed_stream(spark, feed_path, max_files))
    bad = checked.where(F.size("problems") > 0).select(*QUARANTINE_COLUMNS)
    good = checked.where(F.size("problems") == 0).drop("problems")
    paths = {"quarantine": f"{root}/quarantine", "clean": f"{root}/clean"}
    queries = [
        frame.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start(paths[name])
        for name, frame in (("quarantine", bad), ("clean", good))
    ]
    for query in queries:
        query.awaitTermination()
    return paths["clean"], paths["quarantine"]


def read_sink(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Committed content of a file sink folder."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)
