"""Vectors grouped around centroids, with whole numbers throughout.

Components are whole numbers, and few different ones occur in a dimension.
So each vector is stored as places in short lists of occurring numbers, and a
round tabulates the squared difference of every such number to each centroid.
The distance of a vector is then a sum of table entries.  As sums of whole
numbers are exact, the result does not depend on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.tables import stored

#: Vectors stored in one row, with lists of occurring numbers of their own.
BLOCK_ROWS = 8192
#: Components of this size or more have squared distances beyond 64 bits.
TOO_LARGE = 1 << 27
BLOCK_SCHEMA = "rows long, codes binary, numbers array<long>, ends array<int>"


def whole_vectors(vectors: DataFrame, dims: int, scale: int, vec_id: str, vector: str) -> DataFrame:
    """vec_id and components times ``scale``, rounded down, of the vectors that take part."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < TOO_LARGE))
    return vectors.filter(F.size(vector) == dims).filter(usable).select(F.col(vec_id).alias("vec_id"), whole.alias("v"))


def coded_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """Blocks of vectors: their ids, the numbers that occur in each dimension, and each component's place among these."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(a, BLOCK_ROWS)
                values = part.column(1).flatten().to_numpy().reshape(-1, dims)
                found = [np.unique(column, return_inverse=True) for column in values.T]
                codes = np.stack([place for _, place in found]).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.column(0)], pa.list_(part.column(0).type)),
                        pa.array([len(values)]),
                        pa.array([codes.tobytes()], pa.binary()),
                        pa.array([np.concatenate([numbers for numbers, _ in found])]),
                        pa.array([np.cumsum([len(numbers) for numbers, _ in found]).astype(np.int32)]),
                    ],
                    ["ids", "rows", "codes", "numbers", "ends"],
                )

    return vectors.mapInArrow(blocks, f"ids array<{id_type}>, {BLOCK_SCHEMA}")


def _nearest(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Number and squared distance of the nearest centroid of each vector of a block, and the vectors' dimensions."""
    codes = np.frombuffer(block["codes"], "<u2").reshape(centroids.shape[1], -1)
    distances = np.zeros((len(centroids), codes.shape[1]), np.int64)
    columns = []
    for numbers, places, centre in zip(np.split(np.array(block["numbers"]), block["ends"][:-1]), codes, centroids.T):
        table = (numbers - centre[:, None]) ** 2
        distances += table[:, places]
        columns.append(numbers[places])
    # The first of equal distances is that of the smaller number.
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(cluster))], columns


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """For each cluster and dimension: the number of vectors, the sum of the component and of the distances."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                cluster, distance, columns = _nearest(block, centroids)
                present = np.unique(cluster)
                for c in present.tolist():
                    own = cluster == c
                    total = [int(column[own].sum()) for column in columns]
                    held = len(total)
                    yield pa.RecordBatch.from_pydict(
                        {"cluster": [c] * held, "dim": range(held), "n": [int(own.sum())] * held, "total": total, "distance": [int(distance[own].sum())] * held}
                    )

    exact = "decimal(38,0)"
    parts = blocks.mapInArrow(sums, "cluster long, dim long, n long, total long, distance long")
    return parts.groupBy("cluster", "dim").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast(exact)).alias("total"), F.sum(F.col("distance").cast(exact)).alias("distance")
    )


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hashes of seed and id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.v for r in vectors.orderBy(order.asc_nulls_last(), "v").limit(k).collect()], np.int64)


def clustered(
    vectors: DataFrame, k: int = 8, dims: int = 64, scale: int = 1024, rounds: int = 10, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector that takes part.

    Components are multiplied by ``scale`` and rounded down.  Every round gives
    each vector to the centroid with the least squared distance, ties to the
    smaller number, and moves each centroid to the mean of its vectors, rounded
    down; a centroid without vectors stays.

    Vectors that are NULL, have another length than ``dims``, or hold a NULL, a
    non-finite component or one of 2^27 or more after scaling take no part.
    Repeated rows count as often as they occur.  With fewer than ``k`` vectors
    there are as many centroids as vectors, and an empty table gives no rows.
    """
    usable = whole_vectors(vectors, dims, scale, vec_id, vector)
    blocks = stored(coded_blocks(usable, dims), "vector-blocks")
    centroids = first_centroids(usable, k, seed).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        for row in cluster_sums(blocks, centroids).collect():
            centroids[row["cluster"], row["dim"]] = int(row["total"]) // row["n"]
    inertia = {r["cluster"]: int(r["distance"]) for r in cluster_sums(blocks, centroids).filter("dim = 0").collect()} if len(centroids) else {}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    summary = vectors.sparkSession.createDataFrame(of_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return _assigned(blocks, centroids).join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance of every vector."""
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in enumerate(batch.drop_columns("ids").to_pylist()):
                cluster, distance, _ = _nearest(block, centroids)
                ids = batch.column("ids").slice(at, 1).flatten()
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")
