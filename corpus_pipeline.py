"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one of each group of near duplicates stays, documents that
hold benchmark text go, personal data is replaced, and what is left is packed.
Each stage reads what the stage before it has written, so a failure costs one
stage at most.

Run it with ``run(spark, data_dir)``; the folder holds the tables ``documents``,
``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import new_run_dir
from blotter.llm import decontamination, jobs, packing, pii, simhash, toxicity
from blotter.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number each, in a column of a free name: ids may repeat or be null.

    They are written first: numbers given anew at each reading would change with
    the number of cores.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    path = new_run_dir(docs.sparkSession, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, data_dir), jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    rows, row = _numbered(docs)
    groups = simhash.near_duplicates(rows, key=row)
    first = groups.where(F.col(row) == F.col("component_id")).select(row)
    return rows.join(first.hint("shuffle_hash"), row, "left_semi").drop(row)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    rows, row = _numbered(docs)
    benchmark = read_table(spark, f"{data_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_text(rows, benchmark, key=row).where("n_hit > 0").select(row)
    return rows.join(found, row, "left_anti").drop(row)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack(docs, "word_bpe_49k.json", end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
