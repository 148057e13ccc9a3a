"""A training mix that takes sources in proportion to target weights.

Each source gets a target of words.  Within a source every document has the
same number of expected copies; systematic sampling lays these end to end from
one random offset and emits the document once for every whole number that its
stretch crosses.  Documents are laid out by size, so the words taken stay
within about one document's size of the target.  The largest quarter of each
source's documents is drawn first, and the expected copies of the others make
up for what that takes too much or too little.

One source may hold most of the corpus.  Places in the layout therefore come
from a range partitioning over all sources, not from one sort for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimflow.sources.tables import stored

#: The part of each source's documents, by size from the smallest, that is drawn last.
DRAWN_LAST = 0.75
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from one row per document with ``source`` and ``size``.

    Sources in the order of their code points, NULL last, take the weights in
    turn and share ``share`` times all words.  No target exceeds ``most``
    times its source; what is above is shared again by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source, not for each document.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = stored(totals.withColumn("weight", weight), "source-weights")

    def sums(level: float) -> tuple[float, float, float]:
        full = F.col("weight") * F.lit(level) > F.lit(most) * F.col("source_size")
        row = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        return tuple(float(x or 0) for x in row)

    # Words for each unit of weight; it rises as sources reach their limit, until no further one does.
    level, before = 0.0, -1.0
    while level > before:
        total, full, open_weight = sums(level)
        before = level
        if open_weight:
            level = max(level, (share * total - most * full) / open_weight)
    target = F.least(F.col("weight") * F.lit(level), F.lit(most) * F.col("source_size"))
    return weighed.select("source", "source_size", target.cast("double").alias("target"))


def _placed(sized: DataFrame) -> DataFrame:
    """Add ``place``, the 1-based position of each row in its source by size, then key, and ``places``, their number."""
    dealt = sized.repartitionByRange("source", "size", "row_key").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "mix-layout")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("part", "source").agg(F.count(F.lit(1)).alias("rows"))
    offsets = offsets.select(
        F.col("part").alias("_part"),
        F.col("source").alias("_source"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
        F.sum("rows").over(Window.partitionBy("source")).alias("places"),
    )
    inside = F.row_number().over(Window.partitionBy("part", "source").orderBy("size", "row_key"))
    return (
        dealt.withColumn("inside", inside)
        .join(offsets, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("place", F.col("inside") + F.col("offset"))
        .drop("part", "_part", "_source", "inside", "offset")
    )


def _copies(rate: str) -> Column:
    """Whole numbers crossed by the stretch of a row's place, laid out at ``rate`` copies a row."""
    end = F.col(rate) * F.col("place") + F.col("start")
    return F.floor(end) - F.floor(end - F.col(rate))


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 11
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken and row_key.

    ``taken`` is copies times size.  NULL texts have size 0, documents without
    a source form a source of their own, and repeated rows are documents of
    their own.  The same table gives the same mix every time.
    """
    key = F.xxhash64("doc_id", "source", "text").alias("row_key")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), key), "mix-sizes")
    targets = source_targets(sized, weights, share, most).withColumnRenamed("source", "_source")
    offset = F.xxhash64(F.lit(seed), F.col("source")).bitwiseAND(F.lit((1 << 32) - 1)) / F.lit(float(1 << 32))
    even_rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    laid_out = stored(
        _placed(sized)
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumns({"start": offset, "rate": even_rate, "first": F.col("place") > F.col("places") * DRAWN_LAST})
        .withColumn("copies", _copies("rate"))
        .drop("_source", "places"),
        "mix-places",
    )
    left = F.col("target") - F.coalesce(F.sum(F.when(F.col("first"), F.col("copies") * F.col("size"))), F.lit(0))
    rest_size = F.sum(F.when(~F.col("first"), F.col("size")))
    rest = laid_out.groupBy(F.col("source").alias("_source"), "target").agg(
        F.when(rest_size > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), left / rest_size))).otherwise(F.lit(0.0)).alias("rest_rate")
    )
    copies = F.when(F.col("first"), F.col("copies")).otherwise(_copies("rest_rate"))
    return (
        laid_out.join(rest.drop("target"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "row_key")
    )


def mixed(docs: DataFrame, **options: float) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it, with all columns."""
    plan = mix_plan(docs, **options).groupBy("row_key").agg(F.sum("copies").alias("_copies")).filter("_copies > 0")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "source", "text").alias("row_key"))
    # Equal rows are one row here, repeated as often as all of them are taken.
    chosen = keyed.join(plan, "row_key").dropDuplicates(["row_key"])
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")
