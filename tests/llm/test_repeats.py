"""Repeated passages against a search through every window of small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from claimflow.llm import byte_repeats, word_repeats

SCHEMA = "doc_id long, text string, lang string"


def _texts() -> list[tuple]:
    """Made-up documents: shared passages, copies, runs of one word, odd rows."""
    draw = random.Random(3)
    words = ["a", "bé", "c,", "dd", "the", "Of", "x9", "ñu"]

    def some(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    passages = [some(20), some(15), some(40)]
    texts = [some(draw.randrange(5)) + " " + draw.choice(passages) + "\n" + some(draw.randrange(9)) for _ in range(40)]
    texts += [some(n) for n in (0, 1, 12, 13, 14, 60)]
    texts += [texts[0], texts[3], texts[3], "z " * 30, "z " * 45, "same run " + "q " * 14, "\t \n", None, None, some(400)]
    rows = [(i * 3 % 101, t, "en") for i, t in enumerate(texts)]
    return rows + [(rows[0][0], "other text of a repeated id " + passages[0], "en"), (None, texts[2], None), rows[5], rows[5]]


def _words_expected(rows: list[tuple], width: int) -> list[tuple]:
    first = defaultdict(lambda: 2**63)
    split = [(2**63 - 1 if i is None else i, (t or "").split()) for i, t, _ in rows]
    for i, w in split:
        for a in range(len(w) - width + 1):
            first[tuple(w[a : a + width])] = min(first[tuple(w[a : a + width])], i)
    out = []
    for (doc_id, _, _), (i, w) in zip(rows, split):
        gone = {b for a in range(len(w) - width + 1) if first[tuple(w[a : a + width])] < i for b in range(a, a + width)}
        kept = " ".join(x for a, x in enumerate(w) if a not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


def _bytes_expected(rows: list[tuple], width: int) -> list[tuple]:
    data, times = [(t or "").encode() for _, t, _ in rows], defaultdict(int)
    for t in data:
        for a in range(len(t) - width + 1):
            times[t[a : a + width]] += 1
    out = []
    for (doc_id, _, _), t in zip(rows, data):
        gone = {b for a in range(len(t) - width + 1) if times[t[a : a + width]] > 1 for b in range(a, a + width)}
        kept = bytes(x for a, x in enumerate(t) if a not in gone)
        out.append((doc_id, len(t), len(gone), sum(a - 1 not in gone for a in gone), hashlib.sha256(kept).hexdigest(), kept))
    return out


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("width", [13, 5])
def test_words_repeated_from_earlier_documents(spark, width):
    rows = _texts()
    found = word_repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), width)
    assert _sorted(found.collect()) == _sorted(_words_expected(rows, width))


@pytest.mark.parametrize("width", [40, 11])
def test_bytes_repeated_anywhere(spark, width):
    rows = _texts()
    found = byte_repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), width)
    assert _sorted(found.collect()) == _sorted(_bytes_expected(rows, width))


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_repeats.without_repeats(empty).count() == 0
    assert byte_repeats.without_repeats(empty).count() == 0
