"""Clustering around centroids, with exact distances and few of them.

Each round assigns every vector to its nearest centroid and moves the
centroids to the means of their vectors. A vector remembers a lower bound on
its distance to all centroids but its own. While its own one stays nearer than
that, no other distance is worked out.

The bound has to shrink when other centroids move, at most by as far as they
moved. Often it is much less: the vectors of a cluster lie in a sphere around
its centroid, and a centroid that moves sideways as seen from there hardly
comes nearer. How much nearer it can come follows from the angle between its
path and the sphere, in the plane through both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.components import stored
from tracklake.llm.whole_vectors import matrix, rounded, usable_vectors

#: Relative margin for rounding in square roots; closer calls are settled by exact distances.
MARGIN = 1e-9


def nearer_at_most(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector of the cluster.

    radius is that of the sphere around each old centroid that holds the
    cluster. For a vector x and a centroid that moves from a to b,
    |x - a| - |x - b| is at most |b - a| times the cosine of the angle at the
    middle of a and b between b and x. The sphere spans a range of angles;
    the least counts.
    """
    k = len(old)
    moved = np.linalg.norm(new - old, axis=1)
    towards = old[:, None, :] - ((old + new) / 2)[None, :, :]
    away = np.linalg.norm(towards, axis=2)
    with np.errstate(all="ignore"):
        cosine = np.clip((towards * (new - old)[None, :, :]).sum(axis=2) / (away * moved), -1, 1)
        angle = np.arccos(cosine) - np.arcsin(radius[:, None] / away)
    outside = (radius[:, None] < away) & (moved > 0)
    nearer = np.where(outside, moved * np.cos(np.clip(np.where(outside, angle, 0), 0, np.pi / 2)), moved[None, :])
    nearer[np.arange(k), np.arange(k)] = 0
    return nearer.max(axis=1, initial=0)


def _assigned(centroids: np.ndarray, nearer: np.ndarray | None):
    """Vectors with their nearest centroid, squared distance, bound for the others, and number of full scans.

    Without `nearer`, every vector is compared with every centroid.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("point"), centroids.shape[1])
            cluster, bound, scans = (batch.column(c).to_numpy().copy() for c in ("cluster", "bound", "scans"))
            if nearer is None:
                unsure = np.arange(len(points))
            else:
                bound -= nearer[cluster]
                own = np.sqrt(((points - centroids[cluster]) ** 2).sum(axis=1))
                unsure = np.flatnonzero(own >= bound - MARGIN * (1 + own))
            x = points[unsure]
            squares = (x * x).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(axis=1)
            cluster[unsure] = squares.argmin(axis=1)
            squares[np.arange(len(x)), cluster[unsure]] = np.inf
            bound[unsure] = np.sqrt(squares.min(axis=1))
            scans[unsure] += 1
            distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"), pa.array(cluster), pa.array(distance.astype(np.int64)),
                 pa.array(bound), pa.array(scans)], ["vec_id", "point", "cluster", "distance", "bound", "scans"])

    return run


def _moved(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of the clusters, rounded down, and the radius of each cluster around its old centroid."""
    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    new, radius = centroids.copy(), np.zeros(len(centroids))
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"), *sums).collect():
        new[row.cluster] = [row[f"s{i}"] // row.n for i in range(centroids.shape[1])]
        radius[row.cluster] = np.sqrt(row.far) * (1 + MARGIN)
    return new, radius


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, components: int = 64) -> DataFrame:
    """Assign vectors (columns vec_id, embedding) to centroids that move to the mean of their vectors.

    Components are first turned into whole numbers, floor(256 * x), so that
    all results are exact. The first centroids are the vectors whose text
    "seed:vec_id" has the least SHA-256. Equally near centroids: the one with
    the smaller number. Centroids without vectors stay where they are.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (its sums over the cluster and over all), centroid_sha256 (digest of the
    final centroid's components, joined by commas), cluster_size and
    full_scans (in how many rounds the vector was compared with every
    centroid).

    Vectors that are null, of another length, or have a component that is
    null, not finite or beyond +-16,384 are left out. Rows that repeat count
    one by one. Rows without vec_id are clustered but are no first centroids
    unless too few others exist. With fewer vectors than clusters, there are
    as many clusters as vectors. Other columns are ignored.
    """
    points = usable_vectors(embeddings, components).select(
        F.col("vec_id").cast("long").alias("vec_id"), rounded(F.col("embedding")).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    if not first:
        first = [[None, [0] * components]]
    centroids = np.array([row[1] for row in first], np.float64)
    schema = "vec_id long, point array<int>, cluster int, distance long, bound double, scans int"
    state = points.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("bound"), F.lit(0).alias("scans"))
    nearer = None
    for step in range(rounds + 1):
        state = stored(state.mapInArrow(_assigned(centroids, nearer), schema), "clusters")
        if step < rounds:
            moved, radius = _moved(state, centroids)
            nearer, centroids = nearer_at_most(centroids, moved, radius), moved
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    sums = {r.cluster: (r.inertia, r.n) for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia"), F.count("*").alias("n")).collect()}
    total = sum(inertia for inertia, _ in sums.values())
    found = state.sparkSession.createDataFrame(
        [(c, inertia, total, digests[c], n) for c, (inertia, n) in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string, cluster_size long")
    # One row per cluster, whose number is a parameter.
    return state.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "cluster_size", F.col("scans").alias("full_scans"))


def vector_clusters(spark, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
