"""Count tokens with a cache of digests, encoding each distinct text once.

Texts are joined to stored counts by the digest of their content and the
tokenizer's version.  Only contents without a stored count are encoded, one
copy of each, and their counts are appended to the cache.  The cache is a
Parquet table; a later run over a grown corpus encodes only what is new.

Content is normalised in one way: a null text counts as an empty one.  Anything
more would change the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.batches import map_texts
from blotter.llm.tokenizer import process_encoder, tokenizer_version
from blotter.sources.tables import path_exists

#: Declared, as a first run that failed may have left a cache without any file.
_CACHE = "digest binary, n_tokens long, tokenizer string"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row.

    ``cache`` is the cache's folder, made on first use.
    """
    spark = docs.sparkSession
    version = F.lit(tokenizer_version(tokenizer))
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    digest = F.unhex(F.sha2(F.encode(content, "UTF-8"), 256))

    distinct = docs.select(digest.alias("digest"), content.alias("content"))
    distinct = distinct.groupBy("digest").agg(F.any_value("content").alias("content"))
    if path_exists(spark, cache):
        known = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
        distinct = distinct.join(known, "digest", "left_anti")

    def make():
        encoder = process_encoder(tokenizer, drops_space=False)
        return lambda texts: [encoder.counts(texts)]

    missing = map_texts(distinct, ["digest"], "content", make, [T.StructField("n_tokens", T.LongType())])
    missing.withColumn("tokenizer", version).write.mode("append").parquet(cache)

    # Two runs at once may both have stored a content; their counts agree.
    counts = (spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    keys = docs.select(F.col(f"`{key}`"), F.octet_length(content).cast("long").alias("n_bytes"),
                       digest.alias("digest"))
    return keys.join(counts, "digest").select(key, "n_bytes", "n_tokens")
