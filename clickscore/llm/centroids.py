"""Clustering vectors around centroids, with distance bounds from the history of the centroids.

Every vector keeps its distances to all centroids from the round in which it last
looked at them. A centroid that has since moved by ``m`` in all is at most ``m``
nearer or farther. ``m`` is the length of its whole way in a straight line, which is
shorter than the sum of the steps of each round, so bounds stay tight when
centroids wander to and fro. Only vectors whose bounds leave it open which
centroid is nearest look at all of them again. The clusters are the same as without bounds.

The vectors never leave their task. What goes to the driver are sums per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.vectors import by_length, finite_vectors, product, whole
from clickscore.session import stored

STATE = "vec_id long, numbers array<long>, cluster int, round int, distances array<float>"
#: Covers the rounding of distances that are kept as 32-bit floats.
SLACK = 1e-6


def _matrix(lists: pa.Array, columns: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, columns)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.reshape(-1)))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * product(vectors, centroids.T)


def unsettled(vectors: np.ndarray, cluster: np.ndarray, seen: np.ndarray, distances: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
    """The vectors for which another centroid than their own may be the nearest, or as near."""
    moved = np.array([np.sqrt(((history[-1] - old) ** 2).sum(axis=1)) for old in history])[seen]
    rows = np.arange(len(vectors))
    least = distances - moved - SLACK * (distances + moved)
    least[rows, cluster] = np.inf
    others = least.min(axis=1)
    own = distances[rows, cluster] + moved[rows, cluster]
    left = np.flatnonzero(own * (1 + SLACK) >= others)
    exact = np.sqrt(((vectors[left] - history[-1][cluster[left]]) ** 2).sum(axis=1))
    return left[exact * (1 + SLACK) >= others[left]]


def _assign(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` with the nearest of the last centroids for every vector; ties go to the smaller number."""
    centroids, now = history[-1], len(history) - 1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("numbers"), centroids.shape[1])
            if now:
                cluster, seen = (batch.column(c).to_numpy().copy() for c in ("cluster", "round"))
                distances = _matrix(batch.column("distances"), len(centroids)).copy()
                left = unsettled(vectors, cluster, seen, distances, history)
            else:
                cluster, seen = np.zeros((2, len(vectors)), np.int32)
                distances, left = np.zeros((len(vectors), len(centroids)), np.float32), np.arange(len(vectors))
            squares = squared_distances(vectors[left], centroids)
            cluster[left], seen[left], distances[left] = squares.argmin(axis=1), now, np.sqrt(squares)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("numbers"), pa.array(cluster), pa.array(seen),
                                              _lists(distances)], ["vec_id", "numbers", "cluster", "round", "distances"])

    return state.mapInArrow(assign, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to ``floor(sum / count)`` of their vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            np.add.at(sums, batch.column("cluster").to_numpy(), np.pad(_matrix(batch.column("numbers"), centroids.shape[1]), ((0, 0), (0, 1)), constant_values=1))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "total"])

    found = (state.select("cluster", "numbers").mapInArrow(add, "cluster long, place long, total long")
             .groupBy("cluster", "place").agg(F.sum("total").alias("total")).toArrow())
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    sums[found["cluster"].to_numpy(), found["place"].to_numpy()] = found["total"].to_numpy()
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid: every vector's
    nearest centroid after ``rounds`` rounds, and its squared distance to it.

    ``vectors`` has vec_id and embedding. Vectors of ``size`` numbers, all finite, take part;
    others have no row. Their numbers are taken as ``floor(scale * x)``, so results are exact and
    agree between runs. The first centroids are the vectors with the least SHA-256 of
    ``<seed>:<vec_id>``; there are fewer if there are fewer vectors. Equal distances go to the
    smaller cluster number. cluster_inertia and inertia sum the distances of the cluster and of all.
    Repeated rows are vectors of their own. A vector without an id is clustered, but
    starts a cluster only if there are too few others.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, numbers in by_length(batch.column("embedding")):
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _lists(whole(numbers, scale))], ["vec_id", "numbers"])

    usable = finite_vectors(vectors.where(F.size("embedding") == size)).mapInArrow(scaled, "vec_id long, numbers array<long>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "numbers").limit(clusters).select("numbers").toArrow()
    centroids = np.array(first["numbers"].to_pylist(), np.int64).reshape(-1, size)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid array<long>")
    history, state = [centroids], usable
    for _ in range(rounds):
        state = stored(_assign(state, history), "cluster_vectors")
        history.append(_means(state, history[-1]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            distance = ((_matrix(batch.column("numbers"), size) - history[-1][cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(_assign(state, history).mapInArrow(measured, result), "cluster_vectors")
    sums = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    each = found.sparkSession.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), c) for i, c in enumerate(history[-1].tolist())],
                                              "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
