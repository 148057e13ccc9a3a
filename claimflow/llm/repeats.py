"""The Spark side of finding text windows that occur more than once.

There are as many windows as words or bytes, far too many to shuffle.  So each
window first stands behind a key that any equal window has too and that many
neighbouring windows share.  Keys met once settle all their windows.

Behind a shared key, neighbouring windows form a stretch, which has one row and
one hash of its whole content.  Equal stretches repeat all their windows.
Only where a key has stretches of different content, as at the ends of a
repeated passage, do single windows get rows of their own.

Equal texts take part once, as the row of their least id, and have a number
that stands for them in the rows of keys, stretches and windows.  The texts
themselves are shuffled once, into buckets that all later steps read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text import as_bytes, blocks, bound_batches, mixed, range_hashes, signed
from claimflow.sources.tables import fresh_dir, stored

#: Stands for a missing id, which counts as larger than any other.
NO_ID = 2**63 - 1
TEXT_KEY = ["least_id", "text_key"]
#: Text in a bucket, about.
BUCKET_BYTES = 64 << 20

#: For some texts: the text each window belongs to, its start there, its key, and what identifies it.
Windows = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: For the same texts: the text of each of their keys, the key, and whether it occurs there once or more.
Keys = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def distinct_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per distinct text: its least_id, text_key, number and copies; and the same with the text.

    The texts are stored in buckets by least_id and text_key, so that joins on
    these leave them where they are.  Where a row repeats id and text of
    another, the texts have both.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("least_id"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text")
    )
    first = rows.groupBy("text_key").agg(
        F.min("least_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    first = stored(first.withColumn("number", F.monotonically_increasing_id()), "distinct-texts")
    size = first.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    # Dealt like the buckets, each task writes one of them.
    texts = rows.repartition(buckets, *TEXT_KEY).join(first.drop("n_bytes").repartition(buckets, *TEXT_KEY).hint("merge"), TEXT_KEY)
    path = fresh_dir(spark, "texts-by-key")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    texts.select(*TEXT_KEY, "number", "copies", "text").write.bucketBy(buckets, *TEXT_KEY).option("path", path).saveAsTable(table)
    return first, spark.table(table)


def _in_other_terms(name: str) -> Column:
    """A key as Spark has not yet dealt it: both sides of a join are then dealt anew, and hot keys can be split."""
    return F.negative(F.col(name))


def _packed(starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The first window of a stretch and the number of its windows as one number."""
    return pa.array(starts.astype(np.int64) << 32 | counts.astype(np.int64))


def with_lists(texts: DataFrame, numbers: DataFrame, rows: DataFrame, value: str, how: str = "inner") -> DataFrame:
    """The texts with all their values in ``rows`` as a list."""
    lists = rows.groupBy("number").agg(F.collect_list(value).alias("found"))
    return texts.join(numbers.select(*TEXT_KEY, "number").join(lists, "number").drop("number"), TEXT_KEY, how)


def _lists(batch: pa.RecordBatch, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The values listed with the texts of a block, and the text of each."""
    part = batch.column("found").slice(first, end - first)
    return part.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(end - first), part.value_lengths().to_numpy(zero_copy_only=False))


def shared_keys(texts: DataFrame, keys_of: Keys) -> DataFrame:
    """(key, number) of the keys that occur twice, for every text with one."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_bytes(batch.column("text"))
            for a, b in blocks(rows):
                text, key, times = keys_of(rows[a:b])
                yield pa.RecordBatch.from_arrays([signed(key), pa.array(times.astype(np.int8)), batch.column("number").take(pa.array(text + a))], ["key", "times", "number"])

    found = texts.mapInArrow(keys, "key long, times byte, number long")
    twice = found.groupBy("key").agg(F.sum("times").alias("n")).filter("n > 1").select(_in_other_terms("key").alias("_key"))
    held = found.select(_in_other_terms("key").alias("_key"), "number").join(twice, "_key", "left_semi")
    return held.select(_in_other_terms("_key").alias("key"), "number")


def _inside(text: np.ndarray, places: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which windows lie in one of the stretches; a text's windows lie together, so a stretch is a range of them."""
    first = np.searchsorted(text, owner) + (places >> 32)
    steps = np.zeros(len(text) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + (places & 0xFFFFFFFF), -1)
    return np.cumsum(steps[:-1]) > 0


def stretches(listed: DataFrame, windows_of: Windows, by: str) -> DataFrame:
    """(key, content, place, within, number, least_id, copies) of each stretch of windows with one key.

    ``by`` tells what is listed with the texts: the ``key`` that windows must
    have, or the ``place`` of wider stretches that they must lie in.
    ``within`` tells that a window occurs twice in the stretch itself.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_bytes(batch.column("text"))
            for a, b in blocks(rows):
                wanted, owner = _lists(batch, a, b)
                text, start, key, window = windows_of(rows[a:b])
                if by == "key":
                    chosen = np.isin(mixed(key + mixed(text)), mixed(wanted.view(np.uint64) + mixed(owner)))
                else:
                    chosen = _inside(text, wanted, owner)
                text, start, key, window = text[chosen], start[chosen], key[chosen], window[chosen]
                if not len(text):
                    continue
                new = np.ones(len(key), bool)
                new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
                first = np.flatnonzero(new)
                end = np.append(first[1:], len(key))
                stretch = np.cumsum(new) - 1
                # Sorted by stretch and window, equal windows of a stretch are neighbours.
                order = np.lexsort((window, stretch))
                again = (window[order][1:] == window[order][:-1]) & (stretch[1:] == stretch[:-1])
                within = np.bincount(stretch[1:][again], minlength=len(first)) > 0
                own = pa.array(text[first] + a)
                yield pa.RecordBatch.from_arrays(
                    [
                        signed(key[first]),
                        signed(range_hashes(window, first, end)),
                        _packed(start[first], end - first),
                        pa.array(within),
                        *(batch.column(name).take(own) for name in ("number", "least_id", "copies")),
                    ],
                    ["key", "content", "place", "within", "number", "least_id", "copies"],
                )

    return listed.mapInArrow(find, "key long, content long, place long, within boolean, number long, least_id long, copies long")


def single_windows(listed: DataFrame, windows_of: Windows) -> DataFrame:
    """(window, place, number, least_id) of every window in the stretches listed with the texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_bytes(batch.column("text"))
            for a, b in blocks(rows):
                text, start, _, window = windows_of(rows[a:b])
                chosen = np.flatnonzero(_inside(text, *_lists(batch, a, b)))
                own = pa.array(text[chosen] + a)
                yield pa.RecordBatch.from_arrays(
                    [signed(window[chosen]), _packed(start[chosen], np.ones(len(chosen))), *(batch.column(name).take(own) for name in ("number", "least_id"))],
                    ["window", "place", "number", "least_id"],
                )

    return listed.mapInArrow(find, "window long, place long, number long, least_id long")


def repeated_places(texts: DataFrame, numbers: DataFrame, keys_of: Keys, passes: list[Windows], only_later: bool) -> DataFrame:
    """(number, place) of stretches whose windows all occur elsewhere too, or with ``only_later`` in a text of a smaller id.

    Each pass has keys that fewer windows share than those of the one before,
    and looks only at what that one left open.  ``keys_of`` are the keys of
    the first.
    """
    settled = F.col("least_id") > F.col("first_id") if only_later else F.col("times") > 1
    listed, by, done = with_lists(texts, numbers, shared_keys(texts, keys_of), "key"), "key", []
    for windows_of in passes:
        rows = stored(stretches(listed, windows_of, by), "stretches")
        equal = rows.groupBy("key", "content").agg(
            F.sum("copies").alias("times"), F.min("least_id").alias("first_id"), F.min(F.struct("number", "place")).alias("one")
        )
        differ = rows.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high"), F.bool_or("within").alias("within"))
        differ = differ.filter(F.col("within") | (F.col("low") != F.col("high"))).select(_in_other_terms("key").alias("_key"))
        groups = equal.select(_in_other_terms("key").alias("_of"), F.col("content").alias("_content"), "times", "first_id", "one")
        keyed = rows.withColumn("_key", _in_other_terms("key"))
        judged = keyed.join(groups, (F.col("_key") == F.col("_of")) & (F.col("content") == F.col("_content"))).select(
            "_key", "number", "place", settled.alias("settled"), (F.struct("number", "place") == F.col("one")).alias("is_one")
        )
        judged = stored(judged, "judged-stretches")
        done.append(judged.filter("settled").select("number", "place"))
        # Of equal stretches one shows its windows to stretches of other content.
        shown = judged.filter(~F.col("settled") | F.col("is_one")).join(differ, "_key", "left_semi")
        listed, by = with_lists(texts, numbers, shown, "place"), "place"
    windows = stored(single_windows(listed, passes[-1]), "open-windows")
    seen = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times"), F.min("least_id").alias("first_id"), F.max("least_id").alias("last_id"))
    seen = seen.filter(F.col("first_id") < F.col("last_id") if only_later else F.col("times") > 1)
    seen = seen.select(_in_other_terms("window").alias("_window"), "times", "first_id")
    out = windows.withColumn("_window", _in_other_terms("window")).join(seen, "_window").filter(settled).select("number", "place")
    for part in done:
        out = out.unionByName(part)
    return out


def covered(length: int, places: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` words or bytes lie in one of the windows, ``width`` long, of stretches."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, places >> 32, 1)
    np.add.at(steps, (places >> 32) + (places & 0xFFFFFFFF) - 1 + width, -1)
    return np.cumsum(steps[:-1]) > 0


def per_text(texts: DataFrame, numbers: DataFrame, places: DataFrame, cut: Callable[[bytes, np.ndarray | None], tuple], schema: str) -> DataFrame:
    """least_id, text_key, copies, and what ``cut`` makes of each text and the repeated places found in it."""
    schema = f"least_id long, text_key long, copies long, {schema}"

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = (f.values.to_numpy() if f.is_valid else None for f in batch.column("found"))
                rows = [cut(text, places) for text, places in zip(as_bytes(batch.column("text")), found)]
                columns = [*(batch.column(name) for name in (*TEXT_KEY, "copies")), *(pa.array(c) for c in zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in schema.split(", ")])

    return with_lists(texts, numbers, places, "place", "left").mapInArrow(results, schema)


def for_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """doc_id of every document with the result of its text."""
    once = results.dropDuplicates(["text_key"]).withColumn("_key", _in_other_terms("text_key")).drop("text_key")
    return docs.select("doc_id", F.negative(text_key()).alias("_key")).join(once, "_key").drop("_key")
