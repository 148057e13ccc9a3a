"""A quality score for texts from random-indexing word vectors and a small network.

Random indexing gives every word a sparse random vector and adds up those of a
word's neighbours; words used alike get similar sums without any matrix
factorisation.  A text is the mean and the spread of its words' vectors, and a
network of two layers turns that into a probability.  A temperature fitted on
rows that the network hasn't seen makes the probabilities honest.

Words are hashed into ``BUCKETS`` places, so the model has a fixed size.  The
vectors come from the neighbours of all words of the corpus, the network from
at most ``sample_rows`` labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text import as_bytes, blocks, bound_batches, joined, word_hashes

BUCKETS = 1 << 15
DIMS = 48
HIDDEN = 32
#: Non-zero components of a random vector.
SPARSE = 6

# Letters, digits, white space; any other character is a kind of its own, so "!!" is a word beside "yes".
_KIND = np.arange(256)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def _word_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word."""
    data, begins = joined(texts)
    kind = _KIND[data]
    starts = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]]))
    ends = np.append(starts[1:], len(data))
    worded = kind[starts] != 0
    starts, ends = starts[worded], ends[worded]
    return np.searchsorted(begins, starts, "right") - 1, (word_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean and spread of each text's word vectors; zeros for a text without words."""
        out = np.zeros((len(texts), 2 * DIMS), np.float32)
        for a, b in blocks(texts):
            text, place = _word_places(texts[a:b])
            if not len(text):
                continue
            own, first = np.unique(text, return_index=True)
            count = np.diff(np.append(first, len(text)))[:, None]
            words = self.vectors[place]
            mean = np.add.reduceat(words, first, axis=0) / count
            square = np.add.reduceat(words * words, first, axis=0) / count
            out[a + own] = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0))], axis=1)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((pooled - self.centre) / self.spread @ w1 + b1) @ w2 + b2)[:, 0]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        logits = np.clip(self.logits(self.pooled(texts)) / self.temperature, -50, 50).astype(np.float64)
        return 1 / (1 + np.exp(-logits))


def _random_vectors(seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each bucket's non-zero components; those at one place add up."""
    rng = np.random.default_rng(seed)
    drawn = [(rng.integers(0, DIMS, BUCKETS), rng.choice([-1, 1], BUCKETS)) for _ in range(SPARSE)]
    return np.array([d for d, _ in drawn]), np.array([s for _, s in drawn])


def neighbour_sums(batches: Iterable[list[bytes]]) -> np.ndarray:
    """For each bucket the sum of its neighbours' random vectors, and last how often it occurs."""
    dims, signs = _random_vectors()
    total, used = np.zeros(BUCKETS * DIMS), np.zeros(BUCKETS)
    for texts in batches:
        found = [(a + text, place) for a, b in blocks(texts) for text, place in [_word_places(texts[a:b])]]
        if not found:
            continue
        text, place = (np.concatenate(part) for part in zip(*found))
        used += np.bincount(place, minlength=BUCKETS)
        for step in (1, 2):
            same = text[step:] == text[:-step]
            left, right = place[:-step][same], place[step:][same]
            for word, near in ((left, right), (right, left)):
                for d, sign in zip(dims, signs):
                    total += np.bincount(word * DIMS + d[near], sign[near], BUCKETS * DIMS)
    return np.column_stack([total.reshape(BUCKETS, DIMS), used]).astype(np.int64)


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """For each bucket the sum of its neighbours' random vectors and its own, at length 1."""
    total = sums[:, :DIMS] / np.sqrt(np.maximum(sums[:, DIMS:], 1))
    for d, sign in zip(*_random_vectors()):
        total[np.arange(BUCKETS), d] += sign
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def corpus_sums(docs: DataFrame) -> np.ndarray:
    """:func:`neighbour_sums` over all documents, added up by bucket."""
    names = [f"s{i}" for i in range(DIMS + 1)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = neighbour_sums(as_bytes(batch.column(0)) for batch in batches)
        used = np.flatnonzero(own[:, DIMS])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, own[used].T.copy())], ["bucket", *names])

    parts = docs.select("text").mapInArrow(sums, ", ".join(f"{n} long" for n in ["bucket", *names]))
    rows = parts.groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros((BUCKETS, DIMS + 1), np.int64)
    out[rows["bucket"].to_numpy()] = np.column_stack([rows[n].to_numpy() for n in names])
    return out


def untrained(sums: np.ndarray) -> QualityModel:
    """A model with the word vectors of :func:`neighbour_sums` and no network yet."""
    return QualityModel(word_vectors(sums), np.zeros(1), np.ones(1), ())


def fit_network(start: QualityModel, x: np.ndarray, good: np.ndarray, steps: int = 600, seed: int = 3) -> QualityModel:
    """The network from four fifths of the pooled texts ``x``, the temperature from the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    rest, own = order[: len(x) // 5], order[len(x) // 5 :]
    centre, spread = x[own].mean(axis=0), x[own].std(axis=0) + 1e-3
    z, y = (x[own] - centre) / spread, good[own].astype(np.float32)[:, None]
    layers = [
        rng.normal(0, 1 / np.sqrt(z.shape[1]), (z.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, 1)),
        np.zeros(1),
    ]
    speed, scale = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(z), min(512, len(z)))
        hidden = np.tanh(z[batch] @ layers[0] + layers[1])
        out = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -50, 50)))
        back = (out - y[batch]) / len(batch)
        inner = back @ layers[2].T * (1 - hidden * hidden)
        slopes = (z[batch].T @ inner + 1e-4 * layers[0], inner.sum(axis=0), hidden.T @ back + 1e-4 * layers[2], back.sum(axis=0))
        for i, slope in enumerate(slopes):
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            scale[i] = 0.999 * scale[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.01 * (speed[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(start.vectors, centre, spread, tuple(p.astype(np.float32) for p in layers))
    if not len(rest):
        return model
    logits, seen = model.logits(x[rest]), good[rest]

    def loss(temperature: float) -> float:
        return np.logaddexp(0, np.where(seen, -logits, logits) / temperature).mean()

    return replace(model, temperature=float(min(np.geomspace(0.25, 8, 41), key=loss)))


def is_held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Documents whose labels no model learns from, by a checksum of the id; a missing id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000, least_score: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Without labelled rows every score is 0.5.  NULL texts count as empty.
    """
    bound_batches(docs.sparkSession)
    start = untrained(corpus_sums(docs))

    @F.arrow_udf("array<float>")
    def pooled(texts: pa.Array) -> pa.Array:
        found = start.pooled(as_bytes(texts))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))

    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").filter(~is_held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # One small row for each labelled id, however long or often repeated its text is.
    labelled = docs.join(F.broadcast(known), "doc_id").select("doc_id", "quality", F.xxhash64("text").alias("at"), pooled("text").alias("pooled"))
    rows = labelled.groupBy("doc_id").agg(F.min(F.struct("at", "quality", "pooled")).alias("row")).select("doc_id", "row.*").toArrow()
    model = None
    if rows.num_rows:
        rows = rows.sort_by("doc_id")
        x = np.array(rows["pooled"].to_pylist(), np.float32)
        model = fit_network(start, x, rows["quality"].to_numpy() == 1)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(as_bytes(texts)) if model else np.full(len(texts), 0.5))

    scored = docs.select("doc_id", is_held_out().alias("held_out"), F.arrow_udf(score, "double").asNondeterministic()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
