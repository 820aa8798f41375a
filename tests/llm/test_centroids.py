"""Centroid clustering against a plain version that compares every pair."""

import hashlib
import random

import numpy as np
import pytest

from barlake.llm.centroids import Orchard, clustered, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain(rows, k, rounds):
    """(centroids, cluster and squared distance by row) of (vec_id, whole vector)."""
    ids, x = [i for i, _ in rows], np.array([v for _, v in rows], dtype=np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    c = x[order[:k]].copy()
    for last in range(rounds + 1):
        apart = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        at = apart.argmin(axis=1)
        for j in set(at.tolist()) if last < rounds else ():
            c[j] = x[at == j].sum(axis=0) // (at == j).sum()
    return c, sorted(zip(ids, at.tolist(), apart.min(axis=1).tolist()))


def test_orchard_finds_the_first_of_the_nearest_centroids():
    rng = np.random.default_rng(1)
    for dims, spread in ((1, 4), (2, 3), (3, 1000), (64, 300)):
        c, x = rng.integers(-spread, spread, (17, dims)), rng.integers(-spread, spread, (400, dims))
        apart = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        at, distance = Orchard(c).nearest(x)
        assert (at == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_match_the_plain_version(spark):
    rng = random.Random(2)
    kept = [(i, [rng.randrange(-40, 40) / 256 for _ in range(3)]) for i in range(300)]
    kept += [(5, [0.0] * 3), (400, [1e30, -1e30, 0.5]), (401, kept[0][1])]
    odd = [(600, None), (601, []), (602, [1.0, 2.0]), (603, [1.0, None, 2.0]), (604, [float("nan"), 0.0, 0.0]), (605, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", None) for i, v in kept + odd], SCHEMA)
    found, centroids = clustered(table, k=7, rounds=4, size=3)
    whole = [(i, [int(min(max(np.floor(256 * float(np.float32(x))), -(2**26)), 2**26)) for x in v]) for i, v in kept]
    want, rows = plain(whole, 7, 4)
    assert (centroids == want).all()
    assert sorted(map(tuple, found.collect())) == rows


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors(spark, tmp_path, n):
    rows = [(None if i == 2 else i, [float(i)] * 64, "x", None) for i in range(n)] + [(9, None, "x", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path)).collect()
    assert len(found) == n and all(r.distance == r.inertia == 0 for r in found)
    assert len({r.centroid_sha256 for r in found}) == n
