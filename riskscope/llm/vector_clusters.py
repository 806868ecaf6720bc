"""Cluster vectors around centroids by exact integer k-means, comparing few centroids each.

Components are scaled to integers, so that sums, means and distances are exact and a run gives
the same clusters on any number of machines.

Every vector's squared distances to a few fixed pivots are measured once and written beside it.
They place the vector at the apex of a simplex over the pivots, a point with as many coordinates
as there are pivots. Between two apexes lies a lower bound of the true distance, and between one
and the other's mirror image an upper bound. A centroid whose lower bound exceeds the least upper
bound can't be the nearest; only the rest are compared, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.tables import read
from riskscope.session import stored

WIDTH = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 8
LARGEST = 2**27  # of a component: squared distances then fit into 64 bits
_ROUNDING = 1e-6  # of the squared lengths compared; far above what the projection loses
_FLATTEST = 1e-3  # a pivot stands at least this share of the first edge above the others


@dataclass(frozen=True)
class Simplex:
    """Pivots, and the coordinates of their simplex with the first pivot at the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    @staticmethod
    def over(points: np.ndarray, most: int) -> Simplex:
        """Up to ``most`` of the points, each far from the plane through those before it."""
        edges = (points - points[:1]).astype(float)
        above = edges.copy()  # what is left of each edge outside the plane
        chosen, axes, least = [0], [], 0.0
        while len(chosen) < most:
            heights = np.einsum("ij,ij->i", above, above)
            best = int(heights.argmax())
            if heights[best] <= least:
                break
            least = least or _FLATTEST ** 2 * heights[best]
            axis = above[best] / np.sqrt(heights[best])
            axes.append(axis)
            above -= np.outer(above @ axis, axis)
            chosen.append(best)
        corners = edges[chosen[1:]] @ np.array(axes).reshape(len(axes), points.shape[1]).T
        return Simplex(points[chosen], np.tril(corners))

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """Coordinates of objects from their squared distances to the pivots; the last is the
        height over the pivots' plane."""
        to_first = squared[:, 0].astype(float)
        sides = (to_first[:, None] - squared[:, 1:] + (self.corners ** 2).sum(1)) / 2
        base = np.empty_like(sides)
        for k, corner in enumerate(self.corners):  # each corner adds one axis
            base[:, k] = (sides[:, k] - (base[:, :k] * corner[:k]).sum(1)) / corner[k]
        height = np.sqrt(np.maximum(to_first - (base ** 2).sum(1), 0))
        return np.column_stack([base, height])


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every one of a few other vectors."""
    return np.stack([((rows - o) ** 2).sum(1) for o in others], axis=1)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, simplex: Simplex,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid (of equally near ones the first) and squared distance, and how
    many distances were measured in full."""
    at, around = simplex.apexes(to_pivots), simplex.apexes(squared_distances(centroids, simplex.pivots))
    low = ((at[:, None, :] - around[None, :, :]) ** 2).sum(2)
    high = low + 4 * np.outer(at[:, -1], around[:, -1])
    slack = _ROUNDING * (1 + (at ** 2).sum(1)[:, None] + (around ** 2).sum(1)[None, :])
    possible = low - slack <= (high + slack).min(1)[:, None]
    row, centroid = np.nonzero(possible)
    found = np.full(possible.shape, np.iinfo(np.int64).max)
    found[row, centroid] = ((rows[row] - centroids[centroid]) ** 2).sum(1)
    cluster = found.argmin(1)
    return cluster, found[np.arange(len(rows)), cluster], len(row)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """(vec_id, components): vectors of ``width`` finite components, each times ``scale`` and
    rounded down. Others are left out: NULL or of another length, with a component that is NULL,
    not finite, or over ``LARGEST`` when scaled. Repeated rows and ids stay."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width).astype(float)
            with np.errstate(over="ignore", invalid="ignore"):
                x = np.floor(x * scale)
                keep = (np.abs(x) <= LARGEST).all(1)
            flat = pa.array(x[keep].astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(keep)),
                 pa.ListArray.from_arrays(np.arange(keep.sum() + 1, dtype=np.int32) * width, flat)],
                ["vec_id", "components"])
    whole = (F.size(vector_col) == width) & ~F.exists(vector_col, lambda x: x.isNull())
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias(vector_col))
            .where(whole).mapInArrow(scaled, "vec_id long, components array<int>"))


def first_centroids(vectors: DataFrame, clusters: int, salt: str = "1:") -> np.ndarray:
    """The vectors whose salted ids have the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "components").limit(clusters).collect()
    return np.array([r.components for r in rows], dtype=np.int64)


def _with_pivot_distances(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(simplex.pivots)
        for batch in batches:
            rows = _matrix(batch.column(1), simplex.pivots.shape[1]).astype(np.int64)
            flat = pa.array(squared_distances(rows, simplex.pivots).ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * n, flat)],
                ["vec_id", "components", "to_pivots"])
    return vectors.mapInArrow(measured, "vec_id long, components array<int>, to_pivots array<long>")


def _rows_of(batch: pa.RecordBatch, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    n, width = simplex.pivots.shape
    return _matrix(batch.column(1), width).astype(np.int64), _matrix(batch.column(2), n)


def _assigned(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = nearest(*_rows_of(batch, simplex), simplex, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])
    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _moved(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. Each task sends one sum per cluster and component."""
    clusters, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((clusters, width), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            rows, to_pivots = _rows_of(batch, simplex)
            cluster, _, _ = nearest(rows, to_pivots, simplex, centroids)
            for k in range(clusters):
                total[k] += rows[cluster == k].sum(0)
            count += np.bincount(cluster, minlength=clusters)
        place = np.arange(clusters * width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(total.ravel()), pa.array(count.repeat(width))],
            ["place", "total", "n"])
    found = (vectors.mapInArrow(sums, "place int, total long, n long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    moved = centroids.copy()
    for place, total, n in found:
        if n:
            moved[divmod(place, width)] = total // n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    pivots: int = PIVOTS, id_col: str = "vec_id", vector_col: str = "embedding",
                    width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each vector that
    :func:`integer_vectors` keeps.

    Every round assigns all vectors to their nearest centroid and moves each centroid to the
    rounded-down mean of its vectors; one without vectors stays. Distances are squared, and
    inertia is their sum over the cluster and over all. With fewer vectors than clusters, each
    vector starts one. Repeated rows count each time; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_col, vector_col, width, scale)
    centroids = first_centroids(rows, clusters)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, "
                                         "cluster_inertia long, inertia long, centroid_sha256 string")
    simplex = Simplex.over(centroids, pivots)
    rows = stored(_with_pivot_distances(rows, simplex), "vectors")
    for _ in range(rounds):
        centroids = _moved(rows, simplex, centroids)
    found = stored(_assigned(rows, simplex, centroids), "clusters")
    inertia = {r.cluster: r.inertia for r in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), digests[k]) for k in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clusters of the ``embeddings`` table."""
    return cluster_vectors(read(spark, source_dir, "embeddings"))
