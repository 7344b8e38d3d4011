"""The text operators applied to the tables of a data folder.

Every job takes the session and a folder that holds the tables ``documents``,
``pages``, ``benchmark``, ``labels`` and ``embeddings`` as Parquet, and works on
all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import table_root
from blotter.llm import (
    centroids, decontamination, html_text, language_model, merkle, packing, pii, simhash, token_counts, topk_search,
    toxicity, url_filter)
from blotter.sources.tables import read_table

TOXIC_FROM = 0.7
MODEL_TOKENS = 512
_DOUBLE_MAX = 1.7976931348623157e308
#: What is known about whole sites and their sections goes before any general rule.
SITE_RULES = [url_filter.UrlRule(pattern, allow, priority=1) for pattern, allow in (
    ("com/", True), ("example.com/en/", False), ("www.example.com/en/", True), ("net/es/", False), ("net/fr/", False))]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, for building a corpus from a crawl."""
    text = html_text.extract_text(_table(spark, data_dir, "pages"), ["page_id", "url"])
    return text.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest, to audit a corpus before release."""
    return pii.span_report(pii.find_personal_data(_table(spark, data_dir, "documents")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and whether it is longer than a short-context model can read."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), "byte_bpe_50k.json",
                                       table_root(spark, data_dir, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MODEL_TOKENS)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a subword model, to tell prose from noise.

    A fifth of the documents is held out from training.
    """
    held_out = _fold("doc_id", 5) == 1
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out, "piece_bpe_32k.model")
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A toxicity model learnt from two thirds of the labels."""
    labels = _table(spark, data_dir, "labels").where(_fold("doc_id", 3) != 1)
    return toxicity.train(_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages.

    A third of the labels is held out from training.
    """
    scores = toxicity.score(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, by exact inner product."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) <= _DOUBLE_MAX, F.lit(False)))
    vectors = (_table(spark, data_dir, "embeddings").where(x.isNotNull() & finite)
               .select("vec_id", F.transform(x, lambda v: F.floor(1024 * v.cast("double"))).alias("vector")))
    return topk_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), "word_bpe_49k.json", end_id=2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = decontamination.find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may enter the corpus, by their addresses alone.

    ``rule`` is the site rule that decided; elsewhere, unwanted kinds of sites are blocked.
    """
    judged = url_filter.judge(_table(spark, data_dir, "pages"), SITE_RULES + url_filter.unwanted_sites(), ["page_id"])
    return judged.select("page_id", "host", "path", F.when(F.col("priority") == 1, F.col("pattern")).alias("rule"),
                         F.when(F.coalesce("allow", F.lit(True)), "allow").otherwise("block").alias("verdict"),
                         F.col("pattern").alias("decided_by"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, for sampling a corpus evenly by topic."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) <= _DOUBLE_MAX, F.lit(False)))
    vectors = (_table(spark, data_dir, "embeddings").where((F.size(x) == 64) & usable)
               .select("vec_id", F.transform(x, lambda v: F.floor(256 * v.cast("double"))).alias("vector")))
    members, clusters = centroids.cluster(vectors, centroids.first_by_hash(vectors, 40, prefix="2:"), rounds=5)
    rows = [(c.cluster, c.inertia, sum(other.inertia for other in clusters), ",".join(map(str, c.centroid))) for c in clusters]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return members.join(F.broadcast(named), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest and a proof for every document, tried on a copy in which some lengths were tampered with."""
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    present = [F.col(v) + tampered.cast("long") if v == "n_chars" else F.col(v) for v in values]
    proven = merkle.manifest(_table(spark, data_dir, "documents"), values, group="lang", key="doc_id",
                             carried=merkle.leaf(*present))
    folded = proven.withColumn("folded_root", merkle.fold(F.col("carried"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
