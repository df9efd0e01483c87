"""Exact k-means over whole-number vectors that skips centroids by stored pivot distances (LAESA).

Each vector's distances to a few fixed pivots are stored once. By the triangle inequality, the difference
between a vector's and a centroid's distance to a pivot is at most their own distance, so most centroids are
ruled out without looking at the vector. The others get exact distances in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.frames import saved

#: Components of at most this size have exact distances in 64 bits, up to 2048 of them.
LARGEST = 1 << 25
#: Vectors compared at once.
BLOCK = 1 << 14


def _numbers(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """An array column without nulls, whose rows all have ``width`` elements, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to one point (or to one point each)."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for p, pivot in enumerate(pivots):
        apart = np.sqrt(squared_distances(centroids, pivot).astype(float))
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - apart), out=bounds)
    bounds = bounds * (1 - 1e-9) - 1e-6  # leave room for rounding, so that no centroid is ruled out wrongly
    cluster = bounds.argmin(axis=1)
    distance = squared_distances(vectors, centroids[cluster])
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero((bounds[:, number] <= np.sqrt(distance.astype(float))) & (cluster != number))
        found = squared_distances(vectors[near], centroid)
        closer = (found < distance[near]) | ((found == distance[near]) & (number < cluster[near]))
        cluster[near[closer]], distance[near[closer]] = number, found[closer]
    return cluster, distance


def whole_vectors(vectors: DataFrame, width: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Turn vectors into whole numbers, floor(``scale`` * x): (vec_id, vector).

    Only vectors with exactly ``width`` components are kept, none of them null, NaN or infinite, or so large that
    distances would pass 64 bits.
    """
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    rows = vectors.select(F.col(id_col).alias("vec_id"), scaled.alias("scaled")).where(F.size("scaled") == width)
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return rows.where(usable).select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, **columns) -> DataFrame:
    """Cluster vectors around ``k`` centroids and return each one's cluster and squared distance.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), one row for each vector that
    ``whole_vectors`` keeps. The first centroids are the vectors whose ids have the smallest hashes; equal
    ids are ordered by vector. Each round moves every centroid to the mean of its vectors, rounded down; a
    centroid without vectors stays. With fewer than ``k`` vectors there are fewer clusters. Distances are
    exact, so results don't depend on how the vectors are spread over tasks. ``centroid_sha256`` covers the
    final centroid's components, joined by commas. Other columns are ignored.
    """
    rows = whole_vectors(vectors, width, **columns)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(k).collect()  # k rows
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), width)
    pivots = centroids

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _numbers(batch.column(1), np.int64, width)
            apart = np.sqrt(np.stack([squared_distances(points, pivot) for pivot in pivots], axis=1).astype(float))
            lists = pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype=np.int32) * len(pivots), apart.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "to_pivots"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    table = saved(rows.mapInArrow(measured, f"vec_id {kind}, vector array<int>, to_pivots array<double>"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            points = _numbers(part.column(part.num_columns - 2), np.int64, width)
            yield part, points, *nearest(points, _numbers(part.column(part.num_columns - 1), float, len(pivots)), centroids, pivots)

    for _ in range(rounds):

        def summed(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            """One row for each cluster: how many vectors it has here and their sum."""
            counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                for _, points, cluster, _ in assigned(batch, centroids):
                    for number in np.unique(cluster):
                        inside = cluster == number
                        counts[number] += inside.sum()
                        sums[number] += points[inside].sum(axis=0)
            lists = pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * width, sums.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(counts), lists], ["cluster", "n", "sums"])

        parts = table.select("vector", "to_pivots").mapInArrow(summed, "cluster int, n long, sums array<long>")
        sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
        moved = centroids.copy()
        for row in sums.where("n > 0").collect():  # at most k rows
            moved[row.cluster] = [total // row.n for total in row["sums"]]
        if (moved == centroids).all():
            break  # nothing will move any more
        centroids = moved

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = saved(table.mapInArrow(final, f"vec_id {kind}, cluster int, distance long"))
    names = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # at most k rows
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), name) for i, name in names]
    known = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
