"""Each stage of the corpus pipeline on its own.  Unless read from the tables, all texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def other_cores(spark):
    """Files are dealt out for another number of cores once a stage has returned."""
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield lambda: spark.conf.set("spark.sql.leafNodeDefaultParallelism", "13")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def stored(spark, path, texts, files):
    """Documents in many files; ids repeat and may be null."""
    rows = [(i // 2 if i % 5 else None, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(files).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_one_of_each_group_stays(spark, tmp_path, other_cores):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(100)]
    docs = stored(spark, tmp_path / "docs", texts + texts[:40] * 3, 24)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    other_cores()
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_only_benchmark_text_goes(spark, tmp_path, other_cores):
    rng = random.Random(2)
    passage = " ".join(f"b{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [None, ""] + [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(20)) for _ in range(100)]
    docs = stored(spark, tmp_path / "docs", clean + [f"before {passage} after"] * 40, 24)
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    other_cores()
    assert kept.columns == docs.columns
    assert sorted(str(r.text) for r in kept.collect()) == sorted(map(str, clean))


def test_personal_data_is_replaced(spark, tmp_path):
    docs = stored(spark, tmp_path / "docs", [None, "", "write to someone@example.com now"], 1)
    rows = corpus_pipeline.replace_personal_data(spark, docs, "").collect()
    assert {(r.text, r.n_chars) for r in rows} == {(None, None), ("", 0), ("write to [EMAIL] now", 20)}


def test_toxic_documents_go_and_the_rest_is_packed(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").collect()}
    kept = corpus_pipeline.drop_toxic(spark, docs, sf001)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    gone = {r.doc_id for r in docs.select("doc_id").collect()} - ids
    assert len(gone & toxic) > len(toxic) / 2 and len(gone - toxic) < 0.05 * len(ids)
    pieces = corpus_pipeline.pack_sequences(spark, kept, sf001)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids
