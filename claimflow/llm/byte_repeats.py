"""Byte strings that occur twice in a corpus, removed wherever they stand.

A byte goes if it lies in a string of ``window_bytes`` bytes that also starts
anywhere else.  Sorting all suffixes by their first ``window_bytes`` bytes
would put such strings side by side.  Here they are grouped instead: first by a
string of three quarters of a window, the one with the least hash inside it,
which any equal window picks too and about fifty neighbouring windows share.
What is open behind a string that occurs twice is grouped by a longer string in
the same way, and the few windows still open are compared by all their bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.repeats import covered, distinct_texts, for_documents, per_text, repeated_places
from claimflow.llm.text import byte_codes, joined, mixed, window_hashes

_NONE = np.uint64(2**64 - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    rows = np.full(-(-len(values) // width) * width, _NONE)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _digits(texts: list[bytes], width: int, size: int) -> tuple[np.ndarray, ...]:
    """Owner and start of every suffix with ``width`` bytes, its first digit, its bytes' codes, and all digits of the texts."""
    data, begins = joined(texts)
    codes = byte_codes(data)
    digits = window_hashes(codes, size)
    least = sliding_least(digits, width - size + 1)
    lengths = np.maximum(np.diff(begins) - 1 - width + 1, 0)
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + begins[owner]
    return owner, place - begins[owner], least[place] if len(place) else least[:0], place, codes, digits, begins


def _suffixes(texts: list[bytes], width: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    owner, start, digit, place, codes, _, _ = _digits(texts, width, size)
    whole = window_hashes(codes, width)
    return owner, start, digit, whole[place] if len(place) else whole[:0]


def _first_digits(texts: list[bytes], width: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first digits, and whether the bytes behind one stand there twice."""
    owner, _, digit, _, _, digits, begins = _digits(texts, width, size)
    if not len(owner):
        return owner, digit, owner
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (digit[1:] != digit[:-1])]))
    picked, first = np.unique(mixed(digit[new] + mixed(owner[new])), return_index=True)
    # Only bytes with hashes as small as a picked one can be such.
    small = np.flatnonzero(digits <= digit[new].max())
    text = np.searchsorted(begins, small, "right") - 1
    inside = small + size < begins[text + 1]
    seen, times = np.unique(mixed(digits[small[inside]] + mixed(text[inside])), return_counts=True)
    return owner[new][first], digit[new][first], np.minimum(times[np.searchsorted(seen, picked)], 2)


def without_repeats(docs: DataFrame, window_bytes: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept.

    ``kept`` is the bytes left (a cut can fall inside a character).  NULL texts
    are empty.  Repeated rows count as documents of their own, so they lose
    all strings long enough.
    """
    numbers, texts = distinct_texts(docs)
    wide, narrow = max(1, window_bytes * 3 // 4), max(1, window_bytes * 15 // 16)
    passes = [lambda t: _suffixes(t, window_bytes, wide), lambda t: _suffixes(t, window_bytes, narrow)]
    found = repeated_places(texts, numbers, lambda t: _first_digits(t, window_bytes, wide), passes, only_later=False)

    def cut(text: bytes, places: np.ndarray | None) -> tuple:
        if places is None:
            return len(text), 0, 0, hashlib.sha256(text).hexdigest(), text
        gone = covered(len(text), places, window_bytes)
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept

    results = per_text(texts, numbers, found, cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    # A text that stands in several rows repeats all of itself, if it has a window at all.
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= window_bytes)
    return for_documents(docs, results).select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
        F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
    )
