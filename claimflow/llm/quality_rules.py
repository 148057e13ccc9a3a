"""Rule statistics of documents, and an isolation forest that rejects anomalous ones.

A few plain counts describe a text: words, their length, symbols, repeated
lines and repeated word windows.  Two fixed rules reject a text outright.
For the rest an isolation forest looks at how far the counts are beyond what
running text has: random splits leave unusual documents alone after few steps,
so a short mean path marks an anomaly.  The path length below which a document
is rejected is calibrated on all labelled documents.

A tree isolates anomalies among few random rows, so the trees draw theirs from
all labelled documents and take a few hundred kilobytes whatever the corpus
size.  For the threshold Spark counts good and bad documents by path length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text import (
    as_bytes,
    blocks,
    bound_batches,
    byte_codes,
    covered,
    joined,
    mixed,
    range_hashes,
    window_hashes,
    word_bounds,
    word_hashes,
)
from claimflow.sources.tables import stored

REPEAT_WINDOW = 5
#: What running text stays within: symbols a word and a letter, letters a word, and repeated
#: lines, words in repeated windows and unusual marks a word.
MOST_SYMBOLS, MOST_SYMBOLS_A_LETTER = 0.02, 0.005
WORD_LENGTHS = (3, 10)
MOST_REPEATED_LINES, MOST_REPEATED_WORDS, MOST_MARKS = 0.05, 0.1, 0.05
#: Bad documents that must be caught for each good one lost.
GOOD_WEIGHT = 20.0
#: Path lengths are counted in steps of this part of a split.
LENGTH_STEPS = 1024
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?;:=_~^\\{}[]", np.uint8))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place] > 1


def _block_counts(texts: list[bytes]) -> np.ndarray:
    """One row of COUNTS for each text."""
    data, begins = joined(texts)
    starts, ends = word_bounds(data)
    doc = np.searchsorted(begins, starts, "right") - 1
    n = len(texts)
    out = np.zeros((n, len(COUNTS)), np.int64)
    if not len(starts):
        return out
    out[:, 0] = np.bincount(doc, minlength=n)
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_FIRST_BYTE[data], out=total[1:])
    np.add.at(out[:, 1], doc, total[ends] - total[starts])
    for column, kind in ((2, _SYMBOL), (5, _CAPITAL), (6, _MARK)):
        np.cumsum(kind[data], out=total[1:])
        out[:, column] = total[begins[1:]] - total[begins[:-1]]

    words = word_hashes(data, starts, ends)
    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_doc = np.searchsorted(begins, line_starts, "right") - 1
    lines = mixed(range_hashes(byte_codes(data), line_starts, line_ends) + line_doc.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    again = np.ones(len(lines), bool)
    again[first] = False
    out[:, 3] = np.bincount(line_doc[again], minlength=n)

    windows = window_hashes(words, REPEAT_WINDOW)
    if len(windows):
        inside = np.flatnonzero(doc[: len(windows)] == doc[REPEAT_WINDOW - 1 :])
        twice = inside[_repeated(mixed(windows[inside] + doc[inside].astype(np.uint64)))]
        out[:, 4] = np.bincount(doc[covered(len(words), twice, REPEAT_WINDOW)], minlength=n)
    return out


def text_counts(texts: list[bytes]) -> np.ndarray:
    """COUNTS of each text as a row of numbers; a text without words has only symbols."""
    parts = [_block_counts(texts[a:b]) for a, b in blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)


def rule_counts(text: str) -> Column:
    """A struct of the COUNTS of each text; NULL texts count as empty."""

    def counts(texts: pa.Array) -> pa.Array:
        found = text_counts(as_bytes(texts))
        return pa.StructArray.from_arrays([pa.array(found[:, i].copy()) for i in range(len(COUNTS))], list(COUNTS))

    # Marked as not deterministic, so that no filter above repeats the work.
    return F.arrow_udf(counts, "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">").asNondeterministic()(text)


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 10 words, or more than a fifth of the words in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def excesses(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: how far each rate of a text is beyond that of running text.

    A text within all bounds is all zeros, so the forest does not mistake the
    plain variety of good texts for anomalies.
    """
    c = counts.astype(np.float32)
    words, letters = np.maximum(c[:, 0], 1), np.maximum(c[:, 1], 1)
    shortest, longest = WORD_LENGTHS
    length = letters / words
    beyond = [
        c[:, 2] / words - MOST_SYMBOLS,
        c[:, 2] / letters - MOST_SYMBOLS_A_LETTER,
        np.maximum(length - longest, shortest - length),
        c[:, 3] / words - MOST_REPEATED_LINES,
        c[:, 4] / words - MOST_REPEATED_WORDS,
        c[:, 6] / words - MOST_MARKS,
    ]
    return np.maximum(np.stack(beyond, axis=1), 0).astype(np.float32)


@dataclass(frozen=True)
class IsolationForest:
    """Random binary trees as arrays: split column and value of each node, and path length of each leaf.

    Node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``; a leaf has
    column -1.
    """

    column: np.ndarray
    value: np.ndarray
    path: np.ndarray
    threshold: float = 0.0

    @staticmethod
    def fit(rows: np.ndarray, trees: int = 100, tree_rows: int = 32, seed: int = 7) -> IsolationForest:
        """Trees of ``tree_rows`` random rows each; few rows keep similar anomalies from hiding one another."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        depth = int(np.ceil(np.log2(max(2, tree_rows))))
        size = 2 ** (depth + 1) - 1
        column = np.full((trees, size), -1, np.int8)
        value, path = np.zeros((trees, size), np.float32), np.zeros((trees, size), np.float32)
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), tree_rows, replace=False)])]
            while todo:
                node, level, part = todo.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                splittable = np.flatnonzero(high > low)
                if level == depth or not len(splittable):
                    # The rows left in a leaf would take the mean depth of a random tree more.
                    left = len(part)
                    path[t, node] = level + (2 * (np.log(left - 1) + np.euler_gamma) - 2 * (left - 1) / left if left > 2 else left - 1)
                    continue
                c = rng.choice(splittable)
                at = min(np.float32(rng.uniform(low[c], high[c])), np.nextafter(high[c], low[c]))
                column[t, node], value[t, node] = c, at
                right = part[:, c] > at
                todo += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]
        return IsolationForest(column, value, path)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees; short means unusual."""
        total = np.zeros(len(rows))
        for column, value, path in zip(self.column, self.value, self.path):
            going, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            while len(going):
                leaf = column[node] < 0
                total[going[leaf]] += path[node[leaf]]
                going, node = going[~leaf], node[~leaf]
                node = 2 * node + 1 + (rows[going, column[node]] > value[node])
        return total / len(self.column)

    def calibrated(self, steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> IsolationForest:
        """With the threshold that best parts good from bad rows; a lost good row weighs ``GOOD_WEIGHT`` bad ones.

        ``good`` and ``bad`` count the rows whose path length lies in each of ``steps``, which ascend.
        """
        gain = np.cumsum(bad - GOOD_WEIGHT * good)
        best = int(np.argmax(gain))
        if gain[best] <= 0:
            return replace(self, threshold=-1.0)
        above = steps[best + 1 :]
        return replace(self, threshold=float((steps[best] + 1 + above[0]) / 2 / LENGTH_STEPS if len(above) else np.inf))


def _count_rows(counts: pa.Array) -> np.ndarray:
    """The COUNTS of a struct column as rows of numbers."""
    return np.stack([counts.field(i).to_numpy(zero_copy_only=False) for i in range(len(COUNTS))], axis=1)


def fit_forest(counts: DataFrame, labels: DataFrame, trees: int = 100, tree_rows: int = 32) -> IsolationForest | None:
    """Forest and threshold from all labelled documents that pass the base rules.

    ``counts`` has doc_id and COUNTS, ``labels`` doc_id and quality (1: good).
    The trees draw their rows among good and bad documents alike, by a hash of
    the id; every document, once however often it is repeated, counts for the
    threshold.  Without any there is no forest, and only the base rules hold.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(
        counts.filter(~fails_base_rules(F.col("n_words"), F.col("n_repeat_words")))
        .join(known, "doc_id")
        .filter("quality IS NOT NULL")
        .select("doc_id", "quality", *COUNTS)
        .distinct(),
        "labelled-counts",
    )
    drawn = rows.orderBy(F.xxhash64("doc_id"), *COUNTS).limit(trees * tree_rows).select(*COUNTS).toPandas()
    if drawn.empty:
        return None
    forest = IsolationForest.fit(excesses(drawn.to_numpy()), trees, tree_rows)

    @F.arrow_udf("long")
    def step(counts: pa.Array) -> pa.Array:
        return pa.array(np.floor(forest.path_lengths(excesses(_count_rows(counts))) * LENGTH_STEPS).astype(np.int64))

    # Paths have few splits, so there are at most some thousand steps.
    good = F.col("quality") == 1
    by_step = rows.groupBy(step(F.struct(*COUNTS)).alias("step")).agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
    found = by_step.toPandas().sort_values("step")
    return forest.calibrated(*(found[c].to_numpy() for c in ("step", "good", "bad")))


def kept_by(forest: IsolationForest | None):
    """A function of a COUNTS column: passes the base rules and the forest."""

    @F.arrow_udf("boolean")
    def kept(counts: pa.Array) -> pa.Array:
        found = _count_rows(counts)
        passes = (found[:, 0] >= 10) & (100 * found[:, 4] <= 20 * found[:, 0])
        if forest is not None:
            passes &= forest.path_lengths(excesses(found)) >= forest.threshold
        return pa.array(passes)

    return kept


def counted_texts(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every row, stored."""
    bound_batches(docs.sparkSession)
    counts = docs.select("doc_id", rule_counts("text").alias("_counts"))
    return stored(counts.select("doc_id", "_counts.*"), "rule-counts")


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, COUNTS, base_failed and kept for every row of ``docs``.

    NULL and empty texts have zero counts and fail the base rules.  Repeated
    rows get equal verdicts; documents without an id are judged like others.
    """
    counted = counted_texts(docs)
    forest = fit_forest(counted, labels)
    return counted.select(
        "*",
        fails_base_rules(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"),
        kept_by(forest)(F.struct(*COUNTS)).alias("kept"),
    )


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules and the forest keep."""
    counted = counted_texts(docs)
    judge = kept_by(fit_forest(counted, labels)).asNondeterministic()
    # The columns travel as one, so none can have the name of a helper column.
    rows = docs.select(F.struct(*docs.columns).alias("row"), rule_counts("text").alias("counts"))
    return rows.withColumn("kept", judge("counts")).filter("kept").select("row.*")
