"""Exact search for the vectors with the highest inner products.

Scores are found in three phases, after the uniform threshold algorithm.  The
vectors' components are divided into ``PARTS`` parts, and a score is the sum of
the parts' products.

1. Each block of vectors lists, for every query and part, the entries with the
   highest products in that part, and their scores.  The k-th best score listed
   anywhere is a safe cutoff: no result can be lower.
2. The cutoffs go to all blocks.  A vector that reaches the cutoff must reach an
   equal share of it in at least one part, so each block collects just those.
3. Their scores are computed exactly, and each block passes on its k best.

Queries meet vectors in blocks, so neither side has to fit in memory.  Vectors
that are null, or hold a null or a component that is not finite, take no part.
A shorter vector counts as continued by zeros.  Ties go to the smaller id, and a
row never finds its own id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from blotter.config import ship_package
from blotter.llm.batches import slices

PARTS = 4
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
#: Queries of a block that are compared with a block of vectors at once.
_STEP = 128
_NO_CUTOFF = np.iinfo(np.int64).min


def _blocks(rows: DataFrame, number: int, width: int, name: str) -> DataFrame:
    """Rows (``id``, ``vector``, ``cutoff``) in blocks, with vectors continued by zeros to ``width``."""
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    block = F.pmod(F.xxhash64("id"), F.lit(number)).alias("block")
    return (rows.select(block, F.struct("id", F.concat("vector", padding).alias("vector"), "cutoff").alias("row"))
            .groupBy("block").agg(F.collect_list("row").alias("rows"))
            .select("block", F.struct(F.col("rows.id").alias("id"), F.flatten("rows.vector").alias("vector"),
                                      F.col("rows.cutoff").alias("cutoff")).alias(name)))


def exact(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both blocks as the fastest kind of number that holds all their products exactly."""
    # No sum of products, in any order, is larger than the product of the lengths.
    lengths = [np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for rows in (queries, vectors)]
    largest = 1.001 * lengths[0] * lengths[1]
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    return queries.astype(kind), vectors.astype(kind)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The products of each part: parts x queries x vectors."""
    edges = np.linspace(0, queries.shape[1], PARTS + 1).astype(int)
    return np.stack([queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(edges, edges[1:])])


def best(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    ordered = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _listed(parts: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: for each query, the entries that are among the k best in any part."""
    if parts.shape[2] <= k:
        return np.ones(parts.shape[1:], bool)
    chosen = np.zeros(parts.shape[1:], bool)
    for part in parts:
        np.put_along_axis(chosen, np.argpartition(part, -k, axis=1)[:, -k:], True, axis=1)
    return chosen


def _sufficient(parts: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 2: for each query, the entries that reach an equal share of its cutoff in any part."""
    shares = (cutoffs // len(parts) + (cutoffs % len(parts) > 0)).astype(parts.dtype)
    return (parts >= shares[:, None]).any(axis=0)


def _scan(pairs: DataFrame, choose: Callable, k: int) -> DataFrame:
    """The k best of the chosen entries, for each query and block of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in slices(batches, 1):
            (names, asked, cutoffs), (ids, stored, _) = (
                [pair.column(side).field(i)[0].values.to_numpy(zero_copy_only=False) for i in range(3)] for side in (0, 1))
            asked, stored = exact(asked.reshape(len(names), -1), stored.reshape(len(ids), -1))
            for first in range(0, len(names), _STEP):
                some = slice(first, first + _STEP)
                parts = products(asked[some], stored)
                query, entry = np.nonzero(choose(parts, cutoffs[some], k))
                scores = parts[:, query, entry].sum(axis=0).astype(np.int64)
                query += first
                usable = np.flatnonzero((ids[entry] != names[query]) & (scores >= cutoffs[query]))
                top = usable[best(query[usable], scores[usable], ids[entry[usable]], k)]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (
                    names[query[top]], ids[entry[top]], scores[top])], ["query_id", "vec_id", "score"])

    return pairs.select("query", "stored").mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best vectors of each query.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.  A
    query id that repeats asks once, with the smallest of its vectors.
    """
    ship_package(vectors.sparkSession)
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    stored = vectors.where(usable).select(F.col("vec_id").alias("id"), "vector", F.lit(_NO_CUTOFF).alias("cutoff"))
    asked = queries.where(usable).groupBy(F.col("vec_id").alias("id")).agg(F.min("vector").alias("vector"))
    sizes = [df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for df in (stored, asked)]
    width = max(PARTS, *(size[1] for size in sizes))
    vector_blocks, query_blocks = sizes[0][0] // VECTOR_BLOCK + 1, sizes[1][0] // QUERY_BLOCK + 1
    stored = _blocks(stored, vector_blocks, width, "stored")

    def paired(asked: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long")))
        return _blocks(asked, query_blocks, width, "query").select("query", every.alias("block")).join(stored, "block")

    order = W.Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = F.row_number().over(order)
    listed = _scan(paired(asked.withColumn("cutoff", F.lit(_NO_CUTOFF))), _listed, k)
    cutoffs = (listed.withColumn("rank", ranked).where(F.col("rank") <= k).where(F.col("rank") == k)
               .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")))
    asked = asked.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(_NO_CUTOFF)))
    found = _scan(paired(asked), _sufficient, k)
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
