"""Token ids, clusters and resampling on small made-up tables, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from claimflow.llm import centroid_clusters, piece_encoding, ranking, target_resampling

TEXTS = [None, "", " ", "  a  b ", "é é ｶﾞ ¨ ① Ａ\x00\n\t", "▁▁ x ▁", "漢字 😀", "<s> </s> <0x41>", "long" * 5000, "word " * 4000]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choice("ab éé漢😀 　¨ｶﾞ①\n​▁Ａ") for _ in range(draw.randrange(30))) for _ in range(n)]


def with_rules(model: bytes, flags: bytes) -> bytes:
    """The same pieces behind a character map for compatibility forms."""
    spec = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec() + flags
    size, length = len(spec), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return model + b"\x1a" + length + bytes([size]) + spec


@pytest.mark.parametrize("flags", [None, b"", b"\x18\x00", b"\x18\x01\x20\x01"], ids=["no map", "map", "no blank in front", "surplus blanks go"])
def test_ids_and_spans_are_those_of_the_library(model, flags):
    with open(model, "rb") as file:
        content = file.read()
    encoder = piece_encoding.Encoder(content if flags is None else with_rules(content, flags))
    for text in [t or "" for t in TEXTS] + random_texts(500):
        ids, begins, ends = encoder.encode(text)
        expected = encoder.library.encode(text, return_type="offset_mapping", return_bytes=True)
        assert ids.tolist() == [1, *expected["ids"], 2]
        assert list(zip(begins.tolist(), ends.tolist()))[1:-1] == expected["offsets"]


def test_every_document_is_encoded_and_decoded(spark, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a", "y"), (1, "", "x")], "doc_id long, text string, ids string")
    rows = piece_encoding.encoded_texts(docs, model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "" if row.doc_id is not None else "a", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids)
        assert len(row.begins) == len(row.ends) == len(ids)
    assert piece_encoding.encoded_texts(docs.limit(0), model).count() == 0


def plain_clusters(rows: list, k: int, dims: int, rounds: int) -> dict:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {c: sum(d for _, own, d in found if own == c) for c in range(k)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found)


def test_clusters_equal_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=4) + i % 3).tolist()) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1.0] * 3), (403, [None] * 4), (404, [float("nan")] * 4), (405, [float("-inf")] * 4), (7, rows[7][1]), (406, [-9000.5] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    found = centroid_clusters.clustered(table.repartition(3), dims=4)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 8, 4, 10)
    few = centroid_clusters.clustered(table.limit(3), dims=4)
    assert sorted(map(tuple, few.collect())) == plain_clusters(rows[:3], 8, 4, 10)
    assert centroid_clusters.clustered(table.limit(0), dims=4).count() == 0


def test_ranks_count_over_all_ranges(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000 / 10).cast("int").alias("score"), "id")
    found = ranking.ranked(rows.repartition(7), [F.desc("score"), F.col("id")]).collect()
    expected = sorted(((r.score, r.id) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    assert [(r.score, r.id) for r in sorted(found, key=lambda r: r.rank)] == expected
    assert sorted(r.rank for r in found) == list(range(1, 1001))


def plain_features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain_draw(docs: list, target: list) -> list:
    features = [plain_features(t) for _, t in docs]
    s, t = np.zeros(10_000), np.zeros(10_000)
    np.add.at(s, [b for _, f in features for b in f], 1)
    np.add.at(t, [b for text in target for b in plain_features(text)[1]], 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for (i, _), (n, f) in zip(docs, features):
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[: 25 * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("reach", [target_resampling.BRACKET, 0.0])
def test_drawn_documents_equal_a_plain_draw(spark, monkeypatch, reach):
    monkeypatch.setattr(target_resampling.bracket, "__defaults__", (reach or 1e-9,))
    draw = random.Random(8)
    words = ["Red", "blue", "Grün", "x1", "漢字", "a-b", "\n", "z" * 90, "É"]
    docs = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(60)))) for i in range(500)] + [(None, "red blue " * 30), (501, None), (502, "")]
    target = ["red blue red", "blue x1", None, ""]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_resampling.resampled(table, texts)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_draw(docs, target)
    assert target_resampling.resampled(table.limit(0), texts).count() == 0
    assert target_resampling.resampled(table, texts.limit(0)).count() == len(docs)
