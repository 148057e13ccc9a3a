"""Fingerprints, rule counts, base scores, token pieces and source targets against plain versions.

The texts are made up; they include odd characters, repeated rows and missing values.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
import tokenizers as hf_tokenizers
import xxhash

import corpus_pipeline
from claimflow.llm import lattice_score, mixing, near_duplicates, packing, quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, lang string, n_chars int"


def _made_up_rows() -> list[tuple]:
    draw = random.Random(5)
    words = ["The", "the", "cat", "Émile", "ß", "sat", "on", "#", "a$b", "mat.", "😀", "x\x1cy", "no break"]
    texts = [draw.choice([" ", "\n", "\t"]).join(draw.choices(words, k=draw.randrange(0, 90))) for _ in range(60)]
    texts += [texts[3] + " more", texts[3] + "\nmore", "one line\n" * 6, "a b c d e f g h i j k l m n o\n" * 3, None, "", " \n "]
    rows = [(i, t, draw.choice(["b", "a", "ä", None]), "en", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[3], "a", None, 1)]


@pytest.fixture(scope="module")
def rows():
    return _made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(_lower(text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, rows):
    points = [_plain_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, p in enumerate(points):
        for j in range(i):
            if (p ^ points[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g].append(r[0])
    expected = Counter((r[0], f"{p:016x}", min(least[g])) for r, p, g in zip(rows, points, group))
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_rule_counts_of_texts(rows):
    for _, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
        assert quality_rules.text_counts([text.encode()])[0, :5].tolist() == expected


def test_forest_rejects_unusual_documents_by_their_paths(spark):
    draw = random.Random(8)
    syllables = ["ba", "ce", "di", "fo", "gu", "ly", "men", "tor"]

    def text(mark: str) -> str:
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) + mark for _ in range(draw.randint(30, 200)))

    texts = [(i, text("" if i % 10 else draw.choice(["###", "$", " |"])), int(i % 10 > 0)) for i in range(800)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    labels = table.filter("doc_id < 600").select("doc_id", "quality")
    verdicts = {r.doc_id: r for r in quality_rules.rule_verdicts(table.drop("quality"), labels).collect()}
    unseen = [(verdicts[i].kept, good == 1) for i, _, good in texts[600:]]
    assert not any(v.base_failed for v in verdicts.values())
    assert all(kept == good for kept, good in unseen)


def test_every_labelled_document_counts_for_the_threshold(spark):
    """The only five bad documents, of 25,000, are the last by the hash that the trees draw by."""
    docs = spark.range(25_000).withColumnRenamed("id", "doc_id")
    bad = [r.doc_id for r in docs.orderBy(F.xxhash64("doc_id").desc()).limit(5).collect()]
    is_bad = F.col("doc_id").isin(bad)
    made = {c: F.lit(0) for c in quality_rules.COUNTS} | {"n_words": F.lit(100), "word_chars": F.lit(500)}
    # Good documents have many symbols or many marks, bad ones both.
    made["n_symbols"] = F.when(is_bad | (F.col("doc_id") % 10 == 0), 60).otherwise(0)
    made["n_marks"] = F.when(is_bad | (F.col("doc_id") % 10 == 1), 60).otherwise(0)
    counts = docs.select("doc_id", *[made[c].cast("long").alias(c) for c in quality_rules.COUNTS])
    forest = quality_rules.fit_forest(counts, docs.select("doc_id", (~is_bad).cast("int").alias("quality")))
    kept = counts.select("doc_id", quality_rules.kept_by(forest)(F.struct(*quality_rules.COUNTS)).alias("kept"))
    assert sorted(r.doc_id for r in kept.filter("NOT kept").collect()) == sorted(bad)


def test_path_lengths_follow_every_tree():
    rows = np.random.default_rng(3).random((50, 3)).astype(np.float32)
    forest = quality_rules.IsolationForest.fit(rows, trees=5, tree_rows=16)

    def path(tree: int, row: np.ndarray, node: int = 0) -> float:
        c = forest.column[tree, node]
        return forest.path[tree, node] if c < 0 else path(tree, row, 2 * node + 1 + int(row[c] > forest.value[tree, node]))

    assert forest.path_lengths(rows) == pytest.approx([np.mean([path(t, row) for t in range(5)]) for row in rows])


def test_base_scores(docs, rows, vocabularies):
    def tokens(text: str | None) -> list[str]:
        return [*WORD.findall(_lower(text or "")), "</s>"]

    def held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    counts = Counter(t for r in rows if not held_out(r[0]) for t in tokens(r[1]))
    total, distinct = counts.total(), len(counts)
    scores = lattice_score.text_scores(docs, os.path.join(vocabularies, "piece_bpe_32k.model")).collect()
    expected = []
    for doc_id, text, *_ in rows:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens(text))
        expected.append((-1 if doc_id is None else doc_id, held_out(doc_id), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total, round(base, 6)))
    found = [(-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scores]
    assert [f[:5] for f in sorted(found)] == [e[:5] for e in sorted(expected)]
    assert [f[5] for f in sorted(found)] == pytest.approx([e[5] for e in sorted(expected)], abs=1e-5)


def test_token_pieces(docs, rows, vocabularies):
    file = os.path.join(vocabularies, "byte_bpe_50k.json")
    plain = hf_tokenizers.Tokenizer.from_file(file)
    found = packing.packed_pieces(docs, file, capacity=40).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.piece)
        for start, length in {(r.start, r.length) for r in own}:
            part = np.array(ids[start : start + length], "<u4")
            expected[doc_id, start, length, zlib.crc32(part.tobytes())] += 1
        assert sum(r.length for r in own) == len(ids) * sum(r[0] == doc_id for r in rows)
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in found) == expected
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 40


def test_source_targets(docs, rows):
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, [5, 2, 1, 5, 2, 1]))
    total, targets, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while True:
        left = total - sum(targets.values())
        level = left / sum(weights[s] for s in open_sources) if open_sources else 0
        full = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2.0 * sizes[s] for s in full}
        open_sources -= full
    targets |= {s: weights[s] * level for s in open_sources}
    plan = mixing.mix_plan(docs).collect()
    expected = sorted((len(WORD.findall(r[1] or "")), sizes[r[2]], round(targets[r[2]], 6)) for r in rows)
    assert sorted((r["size"], r.source_size, round(r.target, 6)) for r in plan) == expected
    taken = Counter()
    for r in plan:
        taken[r.source_size] += r.taken
    largest = max(len(WORD.findall(r[1] or "")) for r in rows)
    assert all(abs(taken[sizes[s]] - targets[s]) <= largest for s in order)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, docs, vocabularies, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1) for i in range(0, 50, 2)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        assert {r.doc_id for r in left.collect()} <= {r.doc_id for r in before.collect()}, name
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = Counter(i for r in sequences for i in r.doc_ids)
    assert packed and set(packed) == {r.doc_id for r in left.collect()}
    assert all(0 < len(r.tokens) <= 1024 for r in sequences)
