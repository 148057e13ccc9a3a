"""Log-probability of texts over all ways to split their words into known pieces.

A subword vocabulary gives the pieces and their order of merit.  The
probability of a word is the sum over every segmentation of the product of its
pieces' probabilities, which a forward pass over the word's bytes computes in
log space.  Piece probabilities start from the vocabulary's scores and are
then fitted to the training words: each round spreads every distinct word over
its segmentations.

Each word of the training texts is also a piece as a whole, as likely as it is
frequent.  Smaller pieces together get the share of running text that new
words make up, which the share of words seen only once estimates.

Each distinct word is scored once.  Documents meet the word table by the words
themselves; the commonest ``COMMON_WORDS`` are sent to all tasks, so a word that
every document has is never shuffled, and all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text import as_bytes, bound_batches
from claimflow.sources.tables import stored

COMMON_WORDS = 100_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Words times their bytes whose lattices are computed at once.
LATTICE_CELLS = 1 << 17
#: Fills up shorter words; no piece has it.
NO_BYTE = 999
WORD_START = "▁".encode()
_FILTER_BITS = 21


class Pieces:
    """Subword pieces as bytes, with natural log-probabilities, and lookup by hash."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray) -> None:
        self.pieces, self.scores = pieces, scores
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.may_be = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value + byte + 1) * 0x9E3779B97F4A7C15 % 2**64
        return value

    @staticmethod
    def from_sentencepiece(model_file: str) -> Pieces:
        """Pieces of a model file.  Its scores rank them, and a piece of rank r starts with a share of 1 / r."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        found: dict[bytes, float] = {}
        for i in range(model.get_piece_size()):
            if model.is_control(i) or model.is_unknown(i):
                continue
            name = model.id_to_piece(i)
            piece = bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.encode()
            found[piece] = max(found.get(piece, -np.inf), model.get_score(i) if not model.is_byte(i) else -np.inf)
        for byte in range(256):
            found.setdefault(bytes([byte]), -np.inf)
        pieces = sorted(found, key=lambda p: (-found[p], p))
        scores = -np.log(np.arange(len(pieces)) + 3.0)
        return Pieces(pieces, scores - np.log(np.exp(scores).sum()))

    def lattice(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words as rows of bytes: (start, end, rows, pieces) of every span that is a piece in some rows."""
        spans = []
        with np.errstate(over="ignore"):
            for start in range(words.shape[1]):
                value = np.zeros(len(words), np.uint64)
                for end in range(start + 1, min(words.shape[1], start + self.longest) + 1):
                    value = (value + words[:, end - 1] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                    rows = np.flatnonzero(self.may_be[value >> np.uint64(64 - _FILTER_BITS)])
                    if len(rows):
                        at = np.minimum(np.searchsorted(self.hashes, value[rows]), len(self.hashes) - 1)
                        same = self.hashes[at] == value[rows]
                        if same.any():
                            spans.append((start, end, rows[same], self.order[at[same]]))
        return spans

    def log_probabilities(self, words: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of each word, and how often each piece is expected in ``counts`` of them."""
        out, expected = np.zeros(len(words)), np.zeros(len(self.pieces))
        marked = [WORD_START + w for w in words]
        lengths = np.array([len(w) for w in marked], np.int64)
        order = np.argsort(lengths, kind="stable")
        done = 0
        while done < len(order):
            # Words of about the same length share a table; a very long one has its own.
            fitting = (np.arange(len(order) - done) + 1) * lengths[order[done:]] <= LATTICE_CELLS
            own = order[done : done + max(1, int(fitting.sum()))]
            done += len(own)
            each, length = np.arange(len(own)), lengths[own]
            data = np.full((len(own), length[-1]), NO_BYTE, np.uint64)
            data[np.arange(length[-1]) < length[:, None]] = np.frombuffer(b"".join(marked[i] for i in own), np.uint8)
            spans = self.lattice(data)
            ahead = np.full((length[-1] + 1, len(own)), -np.inf)
            ahead[0] = 0
            for start, end, rows, pieces in spans:
                ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[start, rows] + self.scores[pieces])
            out[own] = whole = ahead[length, each]
            if counts is None:
                continue
            behind = np.full(ahead.shape, -np.inf)
            behind[length, each] = 0
            for start, end, rows, pieces in reversed(spans):
                behind[start, rows] = np.logaddexp(behind[start, rows], behind[end, rows] + self.scores[pieces])
            shares = [
                np.exp(ahead[start, rows] + self.scores[pieces] + behind[end, rows] - whole[rows]) * counts[own[rows]]
                for start, end, rows, pieces in spans
            ]
            expected += np.bincount(np.concatenate([s[3] for s in spans]), np.concatenate(shares), len(expected))
        return out, expected


def is_held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 1) -> Column:
    """Documents that the model doesn't learn from, by a checksum of the id; a missing id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def word_table(docs: DataFrame) -> DataFrame:
    """word (lower-case), its count in training documents and in all; the word "" is a text's end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained: Counter[bytes] = Counter()
        others: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = list(trained | others)
            columns = [pa.array(words, pa.binary()).cast(pa.string()), pa.array([trained[w] for w in words], pa.int64()), pa.array([others[w] for w in words], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "trained", "others"])

        for batch in batches:
            for text, held_out in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                to = others if held_out else trained
                to.update(text.lower().split())
                to[b""] += 1
                if len(trained) + len(others) > COUNTED_WORDS:
                    yield counted()
                    trained.clear()
                    others.clear()
        yield counted()

    found = docs.select("text", is_held_out().alias("held_out")).mapInArrow(count, "word string, trained long, others long")
    return found.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("others").alias("others"))


def _fitted(pieces: Pieces, words: DataFrame, rounds: int) -> Pieces:
    """Pieces with probabilities fitted to the distinct training words."""
    for _ in range(rounds):
        current = pieces

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(current.pieces))
            for batch in batches:
                total += current.log_probabilities(as_bytes(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        rows = words.filter("trained > 0 AND word != ''").select("word", F.lit(1.0).alias("n")).mapInArrow(expect, "piece long, n double")
        # One row for each piece of the vocabulary at most.
        found = rows.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        expected = np.full(len(pieces.pieces), 0.1)
        expected[found["piece"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
        pieces = Pieces(pieces.pieces, np.log(expected / expected.sum()))
    return pieces


def text_scores(docs: DataFrame, piece_model: str, rounds: int = 2) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    Tokens are the lower-cased words and one end.  ``base_score`` is the log10
    probability under smoothed word counts, ``score`` under the lattice model.
    NULL and empty texts are an end alone.  Repeated rows repeat their result.
    ``piece_model`` is the path of a piece model, which only the driver reads.
    """
    bound_batches(docs.sparkSession)
    counted = stored(word_table(docs), "word-counts")
    sums = counted.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.count_if(F.col("trained") == 1)).first()
    total, distinct, once = (int(x or 0) for x in sums)
    new_share = (once + 1) / (total + 1)
    pieces = _fitted(Pieces.from_sentencepiece(piece_model), counted, rounds if total else 0)

    def score(words: pa.Array) -> pa.Array:
        return pa.array(pieces.log_probabilities(as_bytes(words))[0] / np.log(10))

    base = F.log10((F.col("trained") + 0.5) / (total + 0.5 * (distinct + 1)))
    words = counted.select(
        "word",
        (F.col("trained") + F.col("others")).alias("n"),
        (F.col("trained") > 0).cast("int").alias("known"),
        base.alias("base"),
        # NULL for a new word.
        F.log10(F.col("trained") * (1 - new_share) / max(total, 1)).alias("whole"),
        (F.arrow_udf(score, "double").asNondeterministic()("word") + float(np.log10(new_share))).alias("in_pieces"),
    )
    either = F.col("whole") + F.log10(1 + F.pow(F.lit(10.0), F.col("in_pieces") - F.col("whole")))
    words = stored(words.select("word", "n", "known", "base", F.coalesce(either, "in_pieces").alias("lattice")), "word-scores")
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    place = {word: i for i, word in enumerate(as_bytes(common["word"]))}
    values = np.stack([common[c].to_numpy().astype(np.float64) for c in ("known", "base", "lattice")], axis=1) if place else np.zeros((0, 3))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            words_left: list[tuple] = []
            for i, text in enumerate(as_bytes(batch.column(1))):
                tokens = Counter(text.lower().split())
                tokens[b""] = 1
                own, times = [], []
                for word, n in tokens.items():
                    at = place.get(word)
                    if at is None:
                        words_left.append((i, xxhash.xxh64_intdigest(word, 42), n))
                    else:
                        own.append(at)
                        times.append(n)
                rows.append((sum(tokens.values()), *(np.array(times, np.float64) @ values[own] if own else (0.0, 0.0, 0.0))))
            if not rows:
                continue
            table, left = np.array(rows), np.array(words_left, np.uint64).reshape(-1, 3)
            keys = pa.concat_arrays([batch.column(0), batch.column(0).take(pa.array(left[:, 0].astype(np.int64)))])
            none = pa.nulls(len(left), pa.float64())
            columns = [pa.concat_arrays([pa.array(table[:, i].copy()), none]) for i in range(4)]
            own = pa.nulls(len(table), pa.int64())
            columns += [pa.concat_arrays([own, pa.array(left[:, i].copy().view(np.int64))]) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([keys, *columns], ["row_key", "n_tokens", "known", "base", "lattice", "word_key", "times"])

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    parts = keyed.select("row_key", "text").mapInArrow(
        split, "row_key long, n_tokens double, known double, base double, lattice double, word_key long, times long"
    )
    parts = stored(parts, "text-words")
    joined = parts.filter("word_key IS NOT NULL").select("row_key", "word_key", "times").join(
        words.select(F.xxhash64("word").alias("word_key"), "known", "base", "lattice"), "word_key"
    )
    rare = joined.select("row_key", F.lit(None).cast("double").alias("n_tokens"), *((F.col("times") * F.col(c)).alias(c) for c in ("known", "base", "lattice")))
    whole = parts.filter("word_key IS NULL").select("row_key", "n_tokens", "known", "base", "lattice").union(rare)
    # Equal rows share a key; each gets its part of their common sum.
    same = F.count("n_tokens")
    sums = whole.groupBy("row_key").agg(*((F.sum(c) / same).alias(c) for c in ("n_tokens", "known", "base", "lattice")))
    sums = sums.select(F.negative("row_key").alias("_key"), "n_tokens", "known", "base", "lattice")
    return (
        keyed.select("doc_id", F.negative("row_key").alias("_key"))
        .join(sums, "_key")
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            F.round("n_tokens").cast("long").alias("n_tokens"),
            F.round("known").cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.col("base").alias("base_score"),
            F.col("lattice").alias("score"),
        )
    )
