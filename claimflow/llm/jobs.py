"""The corpus jobs over stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import (
    byte_repeats,
    centroid_clusters,
    lattice_score,
    mixing,
    near_duplicates,
    packing,
    piece_encoding,
    quality_classifier,
    quality_rules,
    secret_scan,
    target_resampling,
    top_inner,
    word_repeats,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents")).drop("row_key")


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether rules and forest keep it."""
    verdicts = quality_rules.rule_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return verdicts.select("doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept")


def training_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 1024 tokens."""
    return packing.packed_pieces(_table(spark, data_dir, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    return mixing.mix_plan(_table(spark, data_dir, "documents")).drop("row_key")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string in the documents that may be a secret, with its score and verdict."""
    docs = _table(spark, data_dir, "documents")
    return secret_scan.secret_findings(docs, secret_scan.fit_forest(secret_scan.labelled_findings(docs)))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice."""
    return byte_repeats.without_repeats(_table(spark, data_dir, "documents")).drop("kept")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows of earlier ones."""
    return word_repeats.without_repeats(_table(spark, data_dir, "documents")).drop("kept_text")


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_classifier.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every 50th vector with all others."""
    return top_inner.top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by word counts and by the subword lattice."""
    return lattice_score.text_scores(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to."""
    found = piece_encoding.encoded_texts(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every vector around eight centroids, after ten rounds."""
    return centroid_clusters.clustered(_table(spark, data_dir, "embeddings"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts, with the weights of all."""
    return target_resampling.resampled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
