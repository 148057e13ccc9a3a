"""Passages that a document repeats from earlier ones, removed word by word.

A word goes if it lies in a window of ``window_words`` words that also starts in
a document with a smaller id.  Recompression names stretches of words alike
wherever they stand; the names that documents share reveal possible repeats,
and whole windows verify them.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.recompression import window_symbols
from claimflow.llm.repeats import NO_ID, covered, distinct_texts, for_documents, per_text, repeated_places
from claimflow.llm.text import joined, mixed, window_hashes, word_bounds, word_hashes

#: A name has to fit in a window with all that decides it; each round doubles what a name spans.
TOKENS_FOR_A_ROUND = 12


def _windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, shared name and hash of every window of ``width`` words."""
    data, begins = joined(texts)
    starts, ends = word_bounds(data)
    text = np.searchsorted(begins, starts, "right") - 1
    # A token of its own after each text keeps names from reaching over its end.
    tokens = np.empty(len(starts) + len(texts), np.uint64)
    tokens[np.arange(len(starts)) + text] = word_hashes(data, starts, ends)
    first = np.searchsorted(text, np.arange(len(texts) + 1)) + np.arange(len(texts) + 1)
    tokens[first[1:] - 1] = mixed(np.arange(len(texts)) + len(tokens))
    rounds = max(0, (width // TOKENS_FOR_A_ROUND).bit_length())
    window = window_hashes(tokens, width)
    place = np.arange(len(window))
    owner = np.searchsorted(first, place, "right") - 1
    inside = place + width < first[owner + 1]
    return owner[inside], (place - first[owner])[inside], window_symbols(tokens, width, rounds)[inside], window[inside]


def _names(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, _, name, _ = _windows(texts, width)
    _, first = np.unique(mixed(name + mixed(text)), return_index=True)
    return text[first], name[first], np.ones(len(first))


def without_repeats(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and kept_text.

    ``kept_text`` is the words left, joined by blanks.  Documents with equal
    ids are not earlier than each other, and a document without an id is later
    than all others.  NULL texts have no words.  Repeated rows repeat theirs.
    """
    numbers, texts = distinct_texts(docs)
    found = repeated_places(texts, numbers, lambda t: _names(t, window_words), [lambda t: _windows(t, window_words)], only_later=True)

    def cut(text: bytes, places: np.ndarray | None) -> tuple:
        words, removed = text.split(), 0
        n = len(words)
        if places is not None:
            gone = covered(n, places, window_words)
            removed = int(gone.sum())
            words = [w for w, g in zip(words, gone.tolist()) if not g]
        kept = b" ".join(words)
        return n, removed, hashlib.sha256(kept).hexdigest(), kept.decode()

    results = per_text(texts, numbers, found, cut, "n_words long, n_removed long, kept_sha256 string, kept_text string")
    # A later copy of a text repeats all of it, if it has a window at all.
    copied = (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) > F.col("least_id")) & (F.col("n_words") >= window_words)
    return for_documents(docs, results).select(
        "doc_id",
        "n_words",
        F.when(copied, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
        F.when(copied, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
    )
