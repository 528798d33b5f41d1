"""Exact k-means on whole-number vectors, with Orchard's search for the nearest centroid.

Each centroid keeps a list of the others, nearest first. A vector walks down
the list of its current centroid, moves to the list of any nearer centroid it
meets, and stops where the list is more than twice as far away as it is itself:
by the triangle inequality nothing further down can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import written

TOGETHER = 1024             # vectors worked on at once
LARGEST = 1 << 27           # squared distances of 64 such components still fit a long


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances row by row, exact in whole numbers."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids with their neighbour lists; ``points`` holds one per row."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = np.array([squared(points, p) for p in points]).reshape(len(points), len(points))
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        # (gap - 1) // 4 >= d is gap > 4 * d, which could overflow.
        self.limits = (np.take_along_axis(gaps, self.lists, 1) - 1) // 4

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row and its squared distance; ties go to the first."""
        best = np.zeros(len(vectors), np.int64)
        least = squared(vectors, self.points[:1])
        seen = np.zeros((len(vectors), len(self.points)), bool)
        seen[:, 0] = True
        place, rows = np.zeros_like(best), np.arange(len(vectors))
        while len(rows):
            rows = rows[place[rows] < len(self.points)]
            rows = rows[self.limits[best[rows], place[rows]] < least[rows]]
            other = self.lists[best[rows], place[rows]]
            place[rows] += 1
            fresh = ~seen[rows, other]
            tried, other = rows[fresh], other[fresh]
            seen[tried, other] = True
            apart = squared(vectors[tried], self.points[other])
            nearer = (apart < least[tried]) | ((apart == least[tried]) & (other < best[tried]))
            tried, other = tried[nearer], other[nearer]
            best[tried], least[tried], place[tried] = other, apart[nearer], 0
        return best, least


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def usable(vector: Column, width: int, scale: int) -> Column:
    """Whether a vector has ``width`` components, none of them null, endless or too large."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == width) & fits, F.lit(False))


def sums(points: DataFrame, centroids: Centroids) -> list[tuple]:
    """(cluster, count, sum per component) of every non-empty cluster.

    Tasks add up their vectors first, so what is shuffled is a row for each
    task and cluster however the vectors are spread over the clusters.
    """
    width = centroids.points.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids.points), width), np.int64)
        count = np.zeros(len(centroids.points), np.int64)
        for batch in batches:
            vectors = _numbers(batch.column(0), width)
            for start in range(0, len(vectors), TOGETHER):
                some = vectors[start:start + TOGETHER]
                cluster, _ = centroids.nearest(some)
                np.add.at(total, cluster, some)
                count += np.bincount(cluster, minlength=len(count))
        full = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(count[full]),
                                          pa.array(total[full].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "count", "total"])

    parts = points.select("point").mapInArrow(add, "cluster long, count long, total array<long>")
    exact = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(width)]
    return parts.groupBy("cluster").agg(F.sum("count").alias("count"),
                                        F.array(*exact).alias("total")).collect()


def assigned(points: DataFrame, centroids: Centroids) -> DataFrame:
    """(id, cluster, distance) of every point."""
    width = centroids.points.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _numbers(batch.column(1), width)
            for start in range(0, len(vectors), TOGETHER):
                cluster, apart = centroids.nearest(vectors[start:start + TOGETHER])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, TOGETHER), pa.array(cluster.astype(np.int32)),
                     pa.array(apart)], ["id", "cluster", "distance"])

    return points.select("id", "point").mapInArrow(assign, "id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64,
                    scale: int = 256, seed: str = "2", id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for every usable vector.

    Components become whole numbers, floor(``scale`` * x), and so do the means
    of each round, so the result doesn't depend on how rows are spread over
    tasks. The first centroids are the vectors whose "``seed``:id" has the
    smallest SHA-256; an empty cluster keeps its centroid. ``distance`` is
    squared, ``cluster_inertia`` and ``inertia`` are its sums over the cluster
    and over all vectors, and ``centroid`` is an array.

    Left out are null vectors, those of another length than ``width``, and
    those with a null, endless or very large component (``LARGEST``). Repeated
    rows count each; rows with a null id take part like others. With fewer
    vectors than ``clusters`` each is a centroid; without any the result is empty.
    """
    vector = F.col(vector_column).cast("array<double>")
    points = written(vectors.where(usable(vector, width, scale)).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("int")).alias("point")), "points")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(key, "point").limit(clusters).collect()
    centroids = Centroids(np.array([r.point for r in first], np.int64).reshape(-1, width))
    for _ in range(rounds if first else 0):
        means = centroids.points.copy()
        for cluster, count, total in sums(points, centroids):
            means[cluster] = [int(x) // count for x in total]
        centroids = Centroids(means)

    schema = "cluster int, centroid array<long>"
    named = vectors.sparkSession.createDataFrame(
        [(n, p) for n, p in enumerate(centroids.points.tolist())], schema)
    if not first:
        found = vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long")
    else:
        found = written(assigned(points, centroids), "clustered")
    inertia = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .join(named, "cluster"))
    inertia = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return (found.join(F.broadcast(inertia), "cluster")          # a row for each cluster
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia",
                    "inertia", "centroid"))


def digest(centroid: Column) -> Column:
    """The SHA-256 of a centroid's components, joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
