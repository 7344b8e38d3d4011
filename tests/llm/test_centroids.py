"""Clustering with bounds, against comparing every vector with every centroid in every round."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from blotter.llm import centroids, jobs


def brute_force(vectors, start, rounds):
    """Clusters, squared distances and final centroids, with Python's whole numbers."""
    def assign(centers):
        gaps = [[sum((x - y) ** 2 for x, y in zip(v, c)) for c in centers] for v in vectors]
        return [(g.index(min(g)), min(g)) for g in gaps]

    centers = [list(c) for c in start]
    for _ in range(rounds):
        found = assign(centers)
        for i in range(len(centers)):
            members = [v for v, (c, _) in zip(vectors, found) if c == i]
            if members:
                centers[i] = [sum(column) // len(members) for column in zip(*members)]
    return assign(centers), centers


@pytest.mark.parametrize("spread, number, blocks", [(3, 7, 4096), (40, 12, 16), (1, 3, 1), (20, 1, 4096)])
def test_clusters_equal_brute_force(spark, monkeypatch, spread, number, blocks):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", blocks)
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) + 10 * (i % 5) for _ in range(3)] for i in range(200)]
    vectors[50:60] = [vectors[50]] * 10  # repeated rows
    start = vectors[:number]
    rows = spark.createDataFrame([(i if i else None, v, "c") for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<long>, cluster string")
    members, clusters = centroids.cluster(rows, start, rounds=4)
    expected, centers = brute_force(vectors, start, 4)
    got = {r.vec_id or 0: (r.cluster, r.distance) for r in members.collect()}
    assert got == dict(enumerate(expected))
    assert [c.centroid for c in clusters] == centers
    for c in clusters:
        own = [d for cluster, d in expected if cluster == c.cluster]
        assert (c.size, c.inertia) == (len(own), sum(own))


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(1)
    middles = rng.integers(-500, 500, (8, 16))
    vectors = middles[rng.integers(0, 8, 2000)] + rng.integers(-30, 30, (2000, 16))
    state = {name: np.zeros(2000, np.int64) for name in ("cluster", "compared", "nearest", "second")}
    history, compared = middles[None] + rng.integers(-20, 20, (1, 8, 16)), []
    for _ in range(4):
        compared.append(centroids.reassign(vectors, state, history))
        assert (state["cluster"] == centroids.squared_distances(vectors, history[-1]).argmin(axis=1)).all()
        # Centroids that go back and forth have moved little in total.
        history = np.concatenate([history, history[-1:] + (-1) ** len(history) * 15])
    assert compared[0] == 2000 and max(compared[1:]) < 100


def test_large_numbers_are_exact_or_refused():
    vectors = np.array([[2 ** 27, 1], [-2 ** 27, 0]])
    assert centroids.squared_distances(vectors, vectors)[0, 1] == 2 ** 56 + 1
    with pytest.raises(ArithmeticError):
        centroids.squared_distances(vectors * 2 ** 10, vectors)


def test_odd_embeddings(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [[(i * j % 7) / 7 for j in range(64)] for i in range(5)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] * 64, [nan] + [0.5] * 63, [inf] + [0.5] * 63]
    spark.createDataFrame(list(enumerate(good + odd)), "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    rows = jobs.vector_clusters(spark, str(tmp_path)).collect()
    order = sorted(range(5), key=lambda i: hashlib.sha256(b"2:%d" % i).hexdigest())
    assert {r.vec_id: order[r.cluster] for r in rows} == {i: i for i in range(5)}  # each starts a cluster
    assert {(r.distance, r.inertia) for r in rows} == {(0, 0)}
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert jobs.vector_clusters(spark, f"{tmp_path}/none").count() == 0
