"""Clustering around centroids, with the threshold algorithm as the search.

Per dimension the centroids are sorted by their value. A vector walks these lists outward from
its own value, in every dimension at once, and takes the exact distance to each centroid it
meets. A centroid not met yet is at least as far away in every dimension as the last one met
there, so the search ends when these gaps alone add up to more than the best distance.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.session import checkpointed

_AT_ONCE = 2048
_LARGEST = 1 << 27  # keeps squared distances over 64 dimensions within 64 bits
_FAR = np.iinfo(np.int64).max


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector, the number of the nearest centroid and the squared distance to it, over whole
    numbers. Of equally near centroids the first wins."""
    k, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values, dim = np.take_along_axis(centroids, order, axis=0), np.arange(dims)
    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dim], axis=1)
    below = above - 1
    distances = np.full((len(vectors), k), _FAR)
    searching = np.arange(len(vectors))
    for _ in range(k):  # every step meets one more centroid of each list
        x, low, high = vectors[searching], below[searching], above[searching]
        down = np.where(low >= 0, x - values[np.maximum(low, 0), dim], _FAR)
        up = np.where(high < k, values[np.minimum(high, k - 1), dim] - x, _FAR)
        lower = down <= up
        gaps = np.where(lower, down, up)
        below[searching] -= lower
        above[searching] += ~lower
        met = np.zeros((len(searching), k), bool)
        met[np.arange(len(searching))[:, None], order[np.where(lower, low, high), dim]] = True
        row, centroid = np.nonzero(met & (distances[searching] == _FAR))
        distances[searching[row], centroid] = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
        searching = searching[(gaps ** 2).sum(axis=1) <= distances[searching].min(axis=1)]
        if not len(searching):
            break
    return distances.argmin(axis=1), distances.min(axis=1)


def _whole_numbers(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(scaled, -_LARGEST, _LARGEST).astype(np.int64).reshape(-1, dims)


def _assigned(batches, centroids: np.ndarray, scale: int):
    """Slices of the batches with their vectors, clusters and distances."""
    for batch in batches:
        for low in range(0, batch.num_rows, _AT_ONCE):
            rows = batch.slice(low, _AT_ONCE)
            vectors = _whole_numbers(rows.column(1), centroids.shape[1], scale)
            yield rows, vectors, *nearest(vectors, centroids)


def _cluster_sums(centroids: np.ndarray, scale: int):
    """One row per task and cluster: how many vectors it has, and their sum."""
    def add_up(batches):
        count, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors, cluster, _ in _assigned(batches, centroids, scale):
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    return add_up


def _places(centroids: np.ndarray, scale: int):
    def place(batches):
        for rows, _, cluster, distance in _assigned(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return place


def _first_centroids(vectors: DataFrame, k: int, dims: int, scale: int, seed: int) -> np.ndarray:
    pick = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return _whole_numbers(vectors.orderBy(pick, "embedding").limit(k).toArrow()["embedding"].combine_chunks(), dims, scale)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid with vectors moves to their mean, rounded down; the others stay."""
    dims = centroids.shape[1]
    sums = (vectors.mapInArrow(_cluster_sums(centroids, scale), "cluster long, n long, sums array<long>")
            .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[d]) for d in range(dims)]).alias("sums")))
    moved = centroids.copy()
    for row in sums.collect():  # one row per centroid
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster_vectors(embeddings: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` of moving these to the means.

    Components x become whole numbers floor(scale * x), so that results are exact. The first
    centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256. Returns one row per
    vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (sum of distances in the cluster and in all), and ``centroid_sha256`` (of the cluster's
    components, joined by commas).

    Vectors that are null, have another number of components, or have one that is null or not
    finite are left out. Whole numbers beyond 2^27 count as 2^27. Repeated rows are vectors of their
    own and ties go to the smaller number. With fewer than ``k`` vectors each is a centroid; no
    vectors give no rows.
    """
    v = F.col("embedding")
    finite = (F.array_max(v) < F.lit(float("inf"))) & (F.array_min(v) > F.lit(float("-inf")))  # NaN is the largest of all
    vectors = embeddings.select("vec_id", "embedding").where((F.size(v) == dims) & (F.size(F.array_compact(v)) == dims) & finite)
    centroids = _first_centroids(vectors, k, dims, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, scale)
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    placed = checkpointed(vectors.mapInArrow(_places(centroids, scale), f"vec_id {id_type}, cluster int, distance long"))
    inertia = {r["cluster"]: int(r["d"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("d")).collect()}
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = embeddings.sparkSession.createDataFrame(
        [(c, min(d, _FAR), min(sum(inertia.values()), _FAR), names[c]) for c, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
