"""Centroid clustering of embeddings with Orchard's nearest-centroid search.

Every centroid keeps a list of the others, nearest first.  The search for a
vector stands at one centroid and walks its list; at a closer centroid it jumps
to that one's list, and it stops once the next centroid is strictly more than
twice as far from the present one as the vector is.  By the triangle inequality
none after it can be closer or as close.  Centroids tried before are skipped.

All arithmetic is on whole numbers: a component x counts as floor(SCALE * x), so
sums do not depend on the order of the rows and reruns agree.  In each round the
tasks send one sum per centroid and component, never vectors.

Only vectors with exactly ``size`` components, none null or non-finite, are
kept; the others have no row in the result.  Components beyond LARGEST count as
LARGEST, so that four squared distances fit a long; a sum of distances that does not
fit is null.  With fewer vectors than ``k``, each is a centroid; an empty table
gives an empty result.  Equal vectors and rows that share a vec_id, or have none,
each get a row of their own.  Other columns are not read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import tables

SIZE, CENTROIDS, ROUNDS = 64, 40, 5
SCALE, LARGEST = 256, 2**26
#: Vectors that one task searches for at a time.
BLOCK = 8192


def whole(components: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(components.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


class Orchard:
    """Nearest centroids by squared distance; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def _distance(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        gap = vectors - self.centroids[centroids]
        return np.einsum("ij,ij->i", gap, gap)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) per vector.  All vectors search at once;
        ``going`` holds those that have not stopped."""
        k = len(self.centroids)
        at = np.zeros(len(vectors), dtype=np.int64)
        distance = self._distance(vectors, at)
        visited = np.zeros((len(vectors), k), dtype=bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), dtype=np.int64)
        going = np.arange(len(vectors))
        while len(going):
            here, step = at[going], place[going]
            inside = step < k
            inside[inside] = self.apart[here[inside], step[inside]] <= 4 * distance[going[inside]]
            going, here, step = going[inside], here[inside], step[inside]
            other = self.lists[here, step]
            place[going] += 1
            new = ~visited[going, other]
            tried, other, here = going[new], other[new], here[new]
            visited[tried, other] = True
            found = self._distance(vectors[tried], other)
            closer = (found < distance[tried]) | ((found == distance[tried]) & (other < here))
            jump = tried[closer]
            at[jump], distance[jump], place[jump] = other[closer], found[closer], 0
        return at, distance


def _blocks(batches, size: int):
    """(vec_id column, vectors) of at most BLOCK rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
            yield part.column("vec_id"), whole(flat).reshape(-1, size)


def _complete(vectors: DataFrame, size: int) -> DataFrame:
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & finite)


def _first_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""
    key = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "embedding").limit(k).collect()
    return whole(np.array([r.embedding for r in rows], dtype=np.float64))


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors, or where it was."""
    size = centroids.shape[1]

    def sums(batches):
        search = Orchard(centroids)
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, block in _blocks(batches, size):
            at, _ = search.nearest(block)
            np.add.at(total, at, block)
            count += np.bincount(at, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, size), "component": np.tile(np.arange(size), len(used)),
            "total": total[used].ravel(), "n": np.repeat(count[used], size)})

    parts = vectors.mapInArrow(sums, "cluster long, component long, total long, n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.component] = r.total // r.n
    return moved


def clustered(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, size: int = SIZE) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) per kept vector, final centroids)."""
    vectors = _complete(vectors, size)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    centroids = _first_centroids(vectors, k)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches):
        search = Orchard(centroids)
        for ids, block in _blocks(batches, size):
            at, distance = search.nearest(block)
            yield pa.RecordBatch.from_arrays([ids, pa.array(at, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, with the spread of each cluster."""
    found, centroids = clustered(tables.embeddings(spark, base))
    found = tables.stored(found, "embedding-clusters")
    spread = {r.cluster: r.spread for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("spread")).collect()}
    whole_spread = None if None in spread.values() or sum(spread.values()) >= 2**63 else sum(spread.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = spark.createDataFrame(
        [(c, s, whole_spread, digests[c]) for c, s in sorted(spread.items())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
