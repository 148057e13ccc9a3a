"""Documents drawn so that their words resemble those of a target text.

Every run of one or two words falls in one of a fixed number of buckets.  A
bucket's gain is the log-ratio of its share in the target to its share in the
documents, and a document weighs the mean gain of its runs.  With a random
number from a Gumbel distribution added to each weight, the highest sums are a
draw without replacement.

The cutoff between drawn and other documents comes from a quantile sketch: it
gives a bracket of scores, exact counts show whether the cutoff lies in it, and
only the rows in the bracket are sorted to find it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.ranking import ranked
from claimflow.llm.text import as_bytes, blocks, bound_batches, joined
from claimflow.sources.tables import stored

BUCKETS = 10_000
#: How far the first bracket reaches to each side of the cutoff, as a part of all documents.
BRACKET = 0.002
#: Words longer than this are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
# What each byte does to a CRC-32 checksum.
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = (_CRC >> np.uint32(1)) ^ np.where(_CRC & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each range of ``data``, carried on from the checksum ``before`` it."""
    order = np.argsort(-lengths, kind="stable")
    state, at = ~before[order], starts[order]
    longer = np.searchsorted(-lengths[order], -np.arange(LONG_WORD))
    for i, n in enumerate(longer[: np.searchsorted(-longer, 0)].tolist()):
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + i]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out = np.empty_like(before)
    out[order] = ~state
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        out[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]], int(before[i]))
    return out


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a block of texts: the first word of each text (and the end), each word's bucket, and that of the word and its successor.

    The second is -1 for the last word of a text.
    """
    data, text_starts = joined(texts)
    data = _LOWER[data]
    inside = np.concatenate([[False], _IS_WORD[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    bounds = np.searchsorted(starts, text_starts)
    single = checksums(data, starts, lengths, np.zeros(len(starts), np.uint32))
    pairs = np.full(len(starts), -1)
    if len(starts) > 1:
        with_blank = ~(_CRC[(~single[:-1] ^ np.uint32(32)) & np.uint32(255)] ^ (~single[:-1] >> np.uint32(8)))
        pairs[:-1] = checksums(data, starts[1:], lengths[1:], with_blank) % BUCKETS
        pairs[bounds[1:][bounds[1:] > 0] - 1] = -1
    return bounds, (single % BUCKETS).astype(np.int64), pairs


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    bound_batches(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            rows = as_bytes(batch.column(0))
            for a, b in blocks(rows):
                _, single, pairs = feature_buckets(rows[a:b])
                total += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs[pairs >= 0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(of_documents: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's shares, rounded down."""
    s, t = float(of_documents.sum()) + BUCKETS, float(of_target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(of_documents.tolist(), of_target.tolist())])


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    bound_batches(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_bytes(batch.column(1))
            for a, b in blocks(rows):
                bounds, single, pairs = feature_buckets(rows[a:b])
                sums = np.concatenate([[0], np.cumsum(gains[single] + np.where(pairs < 0, 0, gains[pairs]))])
                words = np.diff(bounds)
                features = words + np.maximum(words - 1, 0)
                weight = (sums[bounds[1:]] - sums[bounds[:-1]]) // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel(seed: int, key: str) -> Column:
    """1000 times a number from the standard Gumbel distribution, rounded down, the same for equal keys."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def bracket(scores: DataFrame, wanted: int, total: int, reach: float = BRACKET) -> tuple[int | None, int | None, int]:
    """Scores between which the ``wanted``-th highest of ``total`` lies, and how many are above; None is no bound.

    The sketch may err, so the rows above and inside are counted, and the
    bracket grows until the wanted one is inside.
    """
    while True:
        place = 1 - wanted / total
        ends = [max(0.0, place - reach), min(1.0, place + reach)]
        low, high = scores.agg(F.percentile_approx("score", ends, 10_000)).first()[0]
        low, high = (low if ends[0] > 0 else None), (high if ends[1] < 1 else None)
        over = F.lit(False) if high is None else F.col("score") > high
        under = F.lit(False) if low is None else F.col("score") < low
        above, inside = scores.agg(F.count_if(over), F.count_if(~over & ~under)).first()
        if above < wanted <= above + inside:
            return low, high, above
        reach *= 4


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn: those with the highest scores, ties to smaller ids.
    ``rank`` counts them from 1 and is NULL for the others.  ``target`` has the
    texts to resemble in its column ``text``.

    A NULL text has no words; a document without words weighs 0.  A missing id
    comes after all others in ties.  Repeated rows are documents of their own.
    An empty target or an empty table of documents is fine.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = weighed(docs, gains).withColumn("score", F.col("weight") + gumbel(seed, "doc_id"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "document-scores")
    fits = F.col("n_words") >= least_words
    total = rows.filter(fits).count()
    wanted = total * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select(*result, no_rank)
    low, high, above = bracket(rows.filter(fits), wanted, total)
    over = fits & (F.lit(False) if high is None else F.col("score") > high)
    under = ~fits | (F.lit(False) if low is None else F.col("score") < low)
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("row")]
    near = ranked(rows.filter(~over & ~under), order).withColumn("rank", F.col("rank") + above)
    return (
        ranked(rows.filter(over), order)
        .select(*result, "rank")
        .unionByName(near.select(*result, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")))
        .unionByName(rows.filter(under).select(*result, no_rank))
    )
