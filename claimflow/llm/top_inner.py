"""The vectors with the highest inner products for a set of queries, exactly.

Candidates are stored by descending length.  By Cauchy-Schwarz an inner
product is at most the product of the lengths, so once lengths fall below what
a query still needs, the rest of a task's vectors are out.  For the others a
rotation (from the SVD of a sample) moves most of the length into the first
components: their partial sums plus the product of the remaining lengths
bound the score, and only pairs above the bound are computed in full.

Queries are taken in blocks of ``QUERY_BLOCK``, each compared with all vectors.
What a block sends to the tasks has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimflow.sources.tables import fresh_dir, stored

QUERY_BLOCK = 4096
#: Longest vectors whose scores give each query its first threshold.
HEAD_ROWS = 4096
#: Vectors that the rotation is fitted on.
SAMPLE_ROWS = 10_000
#: Vectors compared at once in a task.
STEP = 512


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def scaled_vectors(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """row, vec_id, whole-numbered components and length, stored by descending length.

    NULL and empty vectors, and those with a NULL or non-finite component, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(finite)
    rows = rows.select(F.col(vec_id).alias("vec_id"), whole.alias("v")).withColumn("length", length)
    return stored(rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")).withColumn("row", F.monotonically_increasing_id()), "scaled-vectors")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id and score of the k best candidates of each query row.

    ``is_query`` is a condition on ``vec_id``.  Components are multiplied by
    ``scale`` and rounded down, so scores are whole numbers.  Candidates are
    all rows but the query's own; ties go to smaller ids.  Vectors that are
    NULL, empty or not finite take no part.  Without queries there are no rows.
    """
    spark = vectors.sparkSession
    rows = scaled_vectors(vectors, vec_id, vector, scale)
    dims = rows.agg(F.max(F.size("v"))).first()[0] or 0

    def arrow(df: DataFrame) -> pa.Table:
        return df.select("row", "vec_id", "v").toArrow()

    sample = _matrix(arrow(rows.orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS))["v"].combine_chunks(), dims)
    rotation = np.linalg.svd(sample.T @ sample)[0] if len(sample) else np.eye(dims)
    head = arrow(rows.orderBy(F.desc("length"), "row").limit(HEAD_ROWS))
    head_rows, head_v = head["row"].to_numpy(), _matrix(head["v"].combine_chunks(), dims)
    queries = stored(rows.filter(is_query), "query-vectors")
    found = fresh_dir(spark, "top-scores")
    schema = "query_row long, query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    after = -1
    while (block := arrow(queries.filter(F.col("row") > after).orderBy("row").limit(QUERY_BLOCK))).num_rows:
        q_rows, q_ids, q = block["row"].to_numpy(), block["vec_id"].to_numpy(), _matrix(block["v"].combine_chunks(), dims)
        after = int(q_rows[-1])
        first = np.where(head_rows[None, :] == q_rows[:, None], -np.inf, q @ head_v.T)
        needed = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(q), -np.inf)
        compare = _comparison(q_rows, q_ids, q, needed, rotation, k)
        rows.select("row", "vec_id", "v").mapInArrow(compare, schema).write.mode("append").parquet(found)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return spark.read.schema(schema).parquet(found).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _comparison(q_rows: np.ndarray, q_ids: np.ndarray, q: np.ndarray, needed: np.ndarray, rotation: np.ndarray, k: int):
    """A function over batches of vectors by descending length: the best of a task for each query."""
    lead = max(1, q.shape[1] // 4)

    def split(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = v @ rotation
        return turned[:, :lead], np.linalg.norm(turned[:, lead:], axis=1), np.linalg.norm(v, axis=1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q_lead, q_rest, q_length = split(q)
        least = needed.copy()
        kept: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, np.int64))] * len(q)
        for batch in batches:
            rows, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            vectors = _matrix(batch.column(2), q.shape[1])
            for a in range(0, len(rows), STEP):
                v = vectors[a : a + STEP]
                v_lead, v_rest, v_length = split(v)
                # Rounding can move a bound by far less than one, and scores are whole.
                open_queries = np.flatnonzero(q_length * v_length.max() + 0.5 >= least)
                if not len(open_queries):
                    continue
                bound = q_lead[open_queries] @ v_lead.T + np.outer(q_rest[open_queries], v_rest) + 0.5
                for i, places in zip(open_queries, bound >= least[open_queries, None]):
                    near = np.flatnonzero(places & (rows[a : a + STEP] != q_rows[i]))
                    if len(near):
                        scores = np.concatenate([kept[i][0], v[near] @ q[i]])
                        own = np.concatenate([kept[i][1], ids[a + near]])
                        good = np.flatnonzero(scores >= least[i])
                        good = good[_best(scores[good], own[good], k)]
                        kept[i] = scores[good], own[good]
                        if len(good) == k:
                            least[i] = max(least[i], scores[good[-1]])
        sizes = [len(x[0]) for x in kept]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(q_rows, sizes)),
                pa.array(np.repeat(q_ids, sizes)),
                pa.array(np.concatenate([x[1] for x in kept]).astype(np.int64)),
                pa.array(np.concatenate([x[0] for x in kept]).astype(np.int64)),
            ],
            ["query_row", "query_id", "vec_id", "score"],
        )

    return compare
