"""Cluster vectors around centroids, skipping distances that bounds rule out.

Every vector remembers when it was last compared with all centroids, and its
squared distances to the nearest and the second nearest then.  All centroids of all
rounds are kept.  A centroid that has moved since by a total displacement of
length d is at most d nearer or farther now, however long its way there was.  So if
the nearest centroid is still nearer than any other can have come, the vector
keeps its cluster.  If not, its present distance to that centroid is computed and
tried the same way, and only vectors that fail again are compared with all
centroids anew.

Vectors and centroids are whole numbers and all comparisons that decide are exact:
bounds that are too close to tell count as failed.  Ties go to the smaller cluster
number.  A cluster's new centroid is the mean of its vectors, rounded down; an empty
cluster keeps its centroid.

Vectors are stored in blocks together with their bounds, and each round writes the
next blocks, so a lost executor costs part of one round.  Only centroids and the
clusters' sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.config import new_run_dir, ship_package
from blotter.llm.batches import slices
from blotter.sources.tables import remove

BLOCK_ROWS = 4096
#: More than the rounding errors of a bound, as a share of it.
MARGIN = 1e-9
#: Above this, squared distances may not fit 64 bits.
LARGEST = 2 ** 61
_STATE = ("cluster", "compared", "nearest", "second")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distances of all vectors (rows) to all centroids (columns)."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    bound = 4 * largest * largest * max(vectors.shape[1], 1)
    if bound > LARGEST:
        raise ArithmeticError(f"components of {largest} are too large for squared distances of 64 bits")
    if bound < 2 ** 53:  # floating-point products are faster, and exact below that
        vectors, centroids = vectors.astype(np.float64), centroids.astype(np.float64)
    squares = (vectors * vectors).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)[None, :]
    return (squares - 2 * (vectors @ centroids.T)).astype(np.int64)


def _two_nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and the nearest and second nearest distance."""
    cluster, rows = distances.argmin(axis=1), np.arange(len(distances))
    nearest = distances[rows, cluster]
    distances[rows, cluster] = np.iinfo(np.int64).max
    return cluster, nearest, distances.min(axis=1)


def reassign(vectors: np.ndarray, state: dict[str, np.ndarray], history: np.ndarray) -> int:
    """Bring the state of a block up to date with the newest centroids; returns the vectors compared anew.

    ``history`` holds the centroids of all rounds: round x centroid x component.
    """
    now = len(history) - 1
    if now == 0:
        failed = np.arange(len(vectors))
    else:
        moved = np.sqrt(((history[:-1] - history[-1]).astype(np.float64) ** 2).sum(axis=2)) * (1 + MARGIN)
        # The longest way of any centroid but one: the longest of all, or the next if that one went farthest.
        ranked = np.sort(moved, axis=1)
        farthest = np.where(moved == ranked[:, -1:], ranked[:, [-2 if moved.shape[1] > 1 else -1]], ranked[:, -1:])
        cluster, then = state["cluster"], state["compared"]
        others = np.sqrt(state["second"].astype(np.float64)) * (1 - MARGIN) - farthest[then, cluster]
        own = np.sqrt(state["nearest"].astype(np.float64)) * (1 + MARGIN) + moved[then, cluster]
        doubtful = np.flatnonzero(own >= others)
        exact = ((vectors[doubtful] - history[-1][cluster[doubtful]]).astype(np.float64) ** 2).sum(axis=1)
        failed = doubtful[np.sqrt(exact) * (1 + MARGIN) >= others[doubtful]]
    if len(failed):
        for name, values in zip(("cluster", "nearest", "second"), _two_nearest(squared_distances(vectors[failed], history[-1]))):
            state[name][failed] = values
        state["compared"][failed] = now
    return len(failed)


def _blocks(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One row per block of vectors: ``ids`` and, one after the other, ``vectors``."""
    kind = vectors.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, BLOCK_ROWS):
            lists = part.column(0), part.column(1).flatten()
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists], ["ids", "vectors"])

    rows = vectors.select(F.col(f"`{key}`"), F.col(f"`{vector}`").cast("array<long>"))
    return rows.mapInArrow(run, f"ids array<{kind}>, vectors array<long>")


def _round(blocks: DataFrame, history: np.ndarray, path: str) -> DataFrame:
    """Write the blocks with every vector in the cluster that is nearest now.

    Besides, each block has the sums, sizes and inertia of its clusters.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(history)
    names = [*_STATE, "distance", "sums", "sizes", "inertia"]
    kind = blocks.schema["ids"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = shared.value
        number, width = history.shape[1:]
        for block in slices(batches, 1):
            vectors, *before = (column[0].values.to_numpy(zero_copy_only=False) for column in block.columns[1:])
            vectors = vectors.reshape(-1, width)
            state = dict(zip(_STATE, map(np.copy, before or np.zeros((len(_STATE), len(vectors)), np.int64))))
            reassign(vectors, state, history)
            cluster = state["cluster"]
            gap = vectors - history[-1][cluster]
            distance = (gap * gap).sum(axis=1)
            sums, inertia = np.zeros((number, width), np.int64), np.zeros(number, np.int64)
            np.add.at(sums, cluster, vectors)
            np.add.at(inertia, cluster, distance)
            lists = [*state.values(), distance, sums.ravel(), np.bincount(cluster, minlength=number), inertia]
            found = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists]
            yield pa.RecordBatch.from_arrays([*block.columns[:2], *found], ["ids", "vectors", *names])

    fields = ", ".join(f"{name} array<long>" for name in ["vectors", *names])
    blocks.mapInArrow(run, f"ids {kind}, {fields}").write.parquet(path)
    return blocks.sparkSession.read.parquet(path)


def _totals(blocks: DataFrame, column: str, size: int) -> list[int]:
    """The sum over all blocks of each element of an array column."""
    summed = blocks.select(F.posexplode(column)).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("n"))
    found = {r["pos"]: int(r["n"]) for r in summed.collect()}
    return [found.get(i, 0) for i in range(size)]


def first_by_hash(vectors: DataFrame, number: int, key: str = "vec_id", vector: str = "vector",
                  prefix: str = "") -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 digests, as starting centroids."""
    digest = F.sha2(F.concat(F.lit(prefix), F.col(key).cast("string")), 256)
    rows = vectors.select(digest.alias("digest"), F.col(vector).alias("vector")).orderBy("digest", "vector").limit(number)
    return [row["vector"] for row in rows.collect()]


def cluster(vectors: DataFrame, start: list[list[int]], rounds: int, key: str = "vec_id",
            vector: str = "vector") -> tuple[DataFrame, list[Row]]:
    """Cluster for some rounds, then assign every vector once more.

    ``vector`` is an array of whole numbers, equally long in all rows and without
    nulls.  Returns ``key``, ``cluster`` and ``distance`` (squared), one row per
    vector, and the clusters: ``cluster``, ``centroid``, ``size`` and ``inertia``, the
    sum of squared distances.  An empty table has no clusters.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[key].dataType.simpleString()
    if not start:
        return spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance long"), []
    folder, width, history = new_run_dir(spark, "centroids"), len(start[0]), np.array([start], np.int64)
    blocks = _blocks(vectors, key, vector)
    for number in range(rounds + 1):
        assigned = _round(blocks, history, f"{folder}/{number}")
        if number:
            remove(spark, f"{folder}/{number - 1}")
        sizes = _totals(assigned, "sizes", len(start))
        if number < rounds:
            sums = np.array(_totals(assigned, "sums", len(start) * width), object).reshape(len(start), width)
            means = [[s // n for s in row] if n else old for row, n, old in zip(sums, sizes, history[-1].tolist())]
            history = np.concatenate([history, np.array([means], np.int64)])
            blocks = assigned.select("ids", "vectors", *_STATE)
    inertia = _totals(assigned, "inertia", len(start))
    clusters = [Row(cluster=i, centroid=history[-1][i].tolist(), size=sizes[i], inertia=inertia[i]) for i in range(len(start))]
    members = assigned.select(F.inline(F.arrays_zip("ids", "cluster", "distance")))
    return members.select(F.col("ids").alias(key), F.col("cluster").cast("int"), "distance"), clusters
