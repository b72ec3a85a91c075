"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors are turned into whole numbers once.  In every round a task takes a block
of vectors and, for each dimension, tabulates the squared difference between
every number that occurs there and every centroid; the distances of the block are
then table rows looked up and added.  Tasks return only the sums of their
clusters' vectors, so a round sends one row per task, cluster and dimension.

Defined results: vectors of another length, or with a null, infinite or
not-a-number component, are left out; repeated rows are vectors of their own;
with fewer vectors than clusters each starts a cluster, and of equally near
centroids the first wins; numbers are clipped to 180,000,000 either way, so that
every distance fits 64 bits, and a sum of distances that does not is given as the
largest 64-bit number; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read

LARGEST = 180_000_000
LARGEST_SUM = (1 << 63) - 1
BLOCK = 8192


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, numbers): floor(scale * component) of every complete vector."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    # Not-a-number is larger than infinity in Spark's order, so the comparison leaves it out as well.
    clipped = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))
    numbers = F.transform("embedding", lambda x: F.floor(clipped(x)).cast("int"))
    return vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", numbers.alias("numbers"))


def first_centroids(numbers: DataFrame, clusters: int, seed: str) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = numbers.select(order.alias("order"), "numbers").orderBy("order", "numbers").limit(clusters).collect()
    return [list(row["numbers"]) for row in rows]


def nearest_centroids(block: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest centroid of each vector and its squared distance, from one table per dimension."""
    distances = np.zeros((len(block), len(centroids)), np.int64)
    for dimension in range(block.shape[1]):
        occurring, at = np.unique(block[:, dimension], return_inverse=True)
        table = (occurring[:, None] - centroids[:, dimension]) ** 2
        distances += table[at]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(block)), nearest]


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
            yield part, part["numbers"].flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _assign(numbers: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, centroids.shape[1]):
            nearest, distance = nearest_centroids(block, centroids)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(nearest, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return numbers.mapInArrow(assign, f"vec_id {numbers.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def moved_centroids(numbers: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floored mean of the vectors nearest to it; one without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, block in _blocks(batches, centroids.shape[1]):
            nearest, _ = nearest_centroids(block, centroids)
            np.add.at(sums, nearest, block)
            members += np.bincount(nearest, minlength=len(centroids))
        cluster, dimension = np.indices(centroids.shape)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (cluster.ravel(), dimension.ravel(), sums.ravel(), np.repeat(members, centroids.shape[1])))],
                                         names=["cluster", "dimension", "sum", "members"])

    sums = (numbers.select("numbers").mapInArrow(add_up, "cluster long, dimension long, sum long, members long")
            .groupBy("cluster", "dimension").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("members").alias("members")))
    moved = centroids.copy()
    for row in sums.where("members > 0").collect():  # one row per cluster and dimension
        moved[row["cluster"], row["dimension"]] = int(row["sum"]) // row["members"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: str = "2") -> DataFrame:
    """The cluster of every vector, its squared distance, the sums of these, and a digest of its centroid."""
    numbers = write_and_read(whole_numbers(vectors, dimensions, scale), "whole-vectors")
    centroids = np.array(first_centroids(numbers, clusters, seed), np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(numbers, centroids)

    assigned = write_and_read(_assign(numbers, centroids), "assigned-vectors")
    rows = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()  # one per cluster
    inertia = {row["cluster"]: int(row["sum"]) for row in rows}
    about = vectors.sparkSession.createDataFrame(
        [(cluster, min(own, LARGEST_SUM), min(sum(inertia.values()), LARGEST_SUM), ",".join(map(str, centroids[cluster])))
         for cluster, own in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
