"""Clusters of vectors by exact k-means over whole numbers.

Components are whole numbers, so a block of vectors holds only so many different
values in each dimension. The block is stored once as those values and, for each
vector, the places of its own among them. A round then squares the difference
between each occurring value and each centroid, and every distance is a sum of
entries looked up in that table. What leaves a task is one sum per cluster and
dimension; everything is whole numbers, so neither the order of rows nor their
partitioning changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakediff.llm.topk import whole_numbers
from lakediff.session import new_run_dir

#: Fewer than 65,536 vectors, so that a place fits 16 bits.
BLOCK_ROWS = 8192
BLOCKS = "ids array<long>, places binary, values binary, sizes binary"


def in_blocks(rows: DataFrame, dims: int) -> DataFrame:
    """``rows`` (vec_id, vector) as blocks of occurring values and places among them."""
    largest = int((2**63 / dims) ** 0.5 / 2) - 1

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                if np.abs(vectors).max() > largest:
                    raise ValueError(f"components beyond {largest} have squared distances beyond 64 bits")
                found = [np.unique(column, return_inverse=True) for column in vectors.T]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "places": pa.array([np.stack([place for _, place in found]).astype("<u2").tobytes()], pa.binary()),
                    "values": pa.array([np.concatenate([value for value, _ in found]).astype("<i8").tobytes()], pa.binary()),
                    "sizes": pa.array([np.array([len(value) for value, _ in found], "<i4").tobytes()], pa.binary()),
                })

    return rows.select("vec_id", "vector").mapInArrow(coded, BLOCKS)


class Block:
    """The vectors of one block, looked up dimension by dimension."""

    def __init__(self, places: bytes, values: bytes, sizes: bytes):
        size = np.frombuffer(sizes, "<i4")
        self._values = np.frombuffer(values, "<i8")
        self._dimension = np.repeat(np.arange(len(size)), size)
        self._at = np.frombuffer(places, "<u2").reshape(len(size), -1) + (np.cumsum(size) - size)[:, None]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (ties: the smaller number) and squared distance."""
        squares = (self._values[:, None] - centroids.T[self._dimension]) ** 2
        distance = np.zeros((self._at.shape[1], len(centroids)), np.int64)
        for at in self._at:
            distance += squares[at]
        best = distance.argmin(1)
        return best, distance[np.arange(len(best)), best]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Componentwise sums of the vectors of each cluster."""
        total = np.zeros((clusters, len(self._at)), np.int64)
        for c in np.unique(cluster):
            total[c] = self._values[self._at[:, cluster == c]].sum(1)
        return total


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.ListScalar, Block]]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch["ids"][i], Block(*(batch[c][i].as_py() for c in ("places", "values", "sizes")))


def assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches):
            cluster, distance = block.nearest(centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": ids.values, "cluster": cluster.astype(np.int32), "distance": distance})

    return blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: the floor of the mean of their vectors; without
    vectors, a centroid stays. One number per cluster and dimension reaches the driver."""
    clusters, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((clusters, dims), np.int64), np.zeros(clusters, np.int64)
        for _, block in _blocks(batches):
            cluster, _ = block.nearest(centroids)
            total += block.sums(cluster, clusters)
            rows += np.bincount(cluster, minlength=clusters)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(np.arange(clusters, dtype=np.int32), dims), "dimension": np.tile(np.arange(dims, dtype=np.int32), clusters),
            "total": total.ravel(), "vectors": np.repeat(rows, dims),
        })

    sums = blocks.mapInArrow(add_up, "cluster int, dimension int, total long, vectors long").groupBy("cluster", "dimension").agg(F.sum("total"), F.sum("vectors"))
    found = centroids.copy()
    for cluster, dimension, total, vectors in sums.collect():
        if vectors:
            found[cluster, dimension] = total // vectors
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Clusters the rows of ``vectors`` (vec_id, embedding) after ``rounds`` of k-means.

    Vectors count as ``floor(scale * x)`` of each component. Those that are NULL, don't
    have ``dims`` components or have a NULL or non-finite one are left out; rows that
    repeat, or share an id, each count. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``, those without an id last; with fewer vectors
    than ``clusters`` there are fewer clusters, and without any no rows.

    Returns ``vec_id``, ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and the cluster's
    ``centroid``. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector")).where(F.size("vector") == dims)
    folder = new_run_dir(spark, "clusters")
    in_blocks(rows, dims).write.parquet(folder)
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = moved(blocks, centroids)
    found = assigned(blocks, centroids)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    own = lambda values, kind: F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return found.select(
        "vec_id", "cluster", "distance", own([inertia.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), own([[int(x) for x in c] for c in centroids], "array<long>").alias("centroid"),
    )
