"""Clusters of vectors around moving centroids, in whole numbers: distances are read from small tables instead of multiplied."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.sinks.shared import saved

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Greatest size of a component after that; squared distances of up to 2,000 dimensions then fit into 64 bits.
LARGEST = 1 << 25
#: Vectors that are measured at once.
CHUNK = 4096


def whole(vector: str) -> F.Column:
    """The components of ``vector`` (array of numbers) times SCALE, rounded down; null if one is missing, not finite or above LARGEST."""
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST), F.lit(False)))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """A list column whose lists have equal lengths, one row each."""
    lists = batch.column(column)
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (the first of equals) and the squared distance to it.

    For each dimension, a table holds the squared difference between every value that occurs and every centroid.
    """
    total = np.zeros((len(rows), len(centroids)), np.int64)
    for values, centers in zip(rows.T, centroids.T):
        occurring, at = np.unique(values, return_inverse=True)
        total += ((occurring[:, None] - centers) ** 2)[at]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(rows)), best]


def measured(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(batch, its vectors, nearest centroids, distances), in chunks."""
    for batch in batches:
        for begin in range(0, batch.num_rows, CHUNK):
            part = batch.slice(begin, CHUNK)
            rows = matrix(part, "x")
            yield part, rows, *nearest(rows, centroids)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, rows, best, _ in measured(batches, centroids):
            count += np.bincount(best, minlength=k)
            for cluster in np.unique(best):
                total[cluster] += rows[best == cluster].sum(axis=0)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(some, pa.int32()), "n": count[some], "total": pa.array(list(total[some]), pa.list_(pa.int64()))})

    # A task sends one row per cluster, whatever its vectors, and the driver gets k rows.
    parts = vectors.select("x").mapInArrow(add, "cluster int, n long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(dims)]).alias("total"))
    out = centroids.copy()
    for cluster, n, total in sums.collect():
        out[cluster] = [t // n for t in total]
    return out


def cluster_vectors(vectors: DataFrame, k: int, rounds: int = 5, dims: int = 64, seed: int = 0) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of each vector with ``dims`` components.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers). Components are rounded down to 1 / SCALE and kept as whole numbers, so
    the result is the same on every cluster. Vectors that are null, of another length, or that hold a null, non-finite or
    huge component (LARGEST / SCALE and more) are left out. The first centroids are the k vectors with the smallest hash of seed and
    vec_id; a row without vec_id is assigned, but never starts a centroid. Repeated rows count as often as they occur. With fewer vectors
    than ``k`` there are fewer centroids, and an empty table gives no rows.

    ``distance`` is squared; the inertias are its sums over the cluster and over all. The hash of the final centroid is taken from
    its components as decimal numbers, joined by commas.
    """
    kept = saved(vectors.where(F.size("embedding") == dims).select("vec_id", whole("embedding").alias("x")).where("x IS NOT NULL"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(order, "x").limit(k).select("x").collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return kept.limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256"
        )
    for _ in range(rounds):
        before, centroids = centroids, moved(kept, centroids)
        if (before == centroids).all():  # further rounds would change nothing
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in measured(batches, centroids):
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": pa.array(best, pa.int32()), "distance": distance})

    id_type = kept.schema["vec_id"].dataType.simpleString()
    assigned = saved(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [
        (cluster, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
        for cluster, own in inertia.items()
    ]
    about = kept.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), k=40, seed=2)
