"""Near-duplicate documents by SimHash, found by meeting in the middle.

Every text gets a 64-bit fingerprint: bit by bit the majority over the hashes
of its word shingles.  Two texts are linked when their fingerprints differ in
at most ``max_bits`` bits, and groups are the connected components of links.

Two fingerprints within a radius have a point halfway between them.  So every
fingerprint emits all variants within half the radius, the variants are
shuffled, and fingerprints that meet at a variant are verified.  For an odd
radius the bits are first cut into three bands: a pair that differs at all
differs in some band, and without that band it is within the next smaller,
even radius.  With 3 bits that makes 131 variants for a fingerprint where the
ball of radius 2 has 2,081.

Equal fingerprints take part once, however many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text import as_bytes, bound_batches
from claimflow.operators.components import connected_components
from claimflow.sources.tables import stored

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16
#: Fingerprints whose variants one task emits.
EMITTED_AT_ONCE = 1 << 13


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text, as an unsigned number.

    A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * counts > len(hashes)))


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "simhash") -> DataFrame:
    """Add the fingerprint of ``text`` as a long (its bits; NULL text: 0)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, simhash.asNondeterministic()(F.col(text)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def variant_masks(max_bits: int) -> list[tuple[int, int, int]]:
    """(band, bits to keep, bits to flip) of every variant a fingerprint emits."""
    everything = (1 << BITS) - 1
    if max_bits % 2:
        cuts = [BITS * i // 3 for i in range(4)]
        kept = [everything & ~((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    else:
        kept = [everything]
    masks = []
    for band, keep in enumerate(kept):
        places = [1 << i for i in range(BITS) if keep >> i & 1]
        for n in range(max_bits // 2 + 1):
            masks += [(band, _signed(keep), _signed(sum(flips))) for flips in combinations(places, n)]
    return masks


def _links_in_bucket(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members as all pairs within ``max_bits`` would, at most one a member."""
    links, rest = [], members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            point = reached.pop()
            near = np.bitwise_count(rest ^ point) <= max_bits
            if near.any():
                links += [(point, other) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def _verified_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each bucket; rows come sorted by bucket."""
    held: list[np.ndarray] = []

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((rows[1:, 0] != rows[:-1, 0]) | (rows[1:, 1] != rows[:-1, 1])) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(rows)]])
        points = rows[:, 2].view(np.uint64)
        twos = starts[ends - starts == 2]
        twos = twos[np.bitwise_count(points[twos] ^ points[twos + 1]) <= max_bits]
        found = [np.stack([points[twos], points[twos + 1]], axis=1)]
        for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            if links := _links_in_bucket(points[a:b], max_bits):
                found.append(np.array(links, np.uint64))
        pairs = np.unique(np.concatenate(found).view(np.int64), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["src", "dst"])

    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
        if not len(rows):
            continue
        last = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))[-1]) + 1 if (rows[:, :2] != rows[-1, :2]).any() else 0
        if last:
            yield links_of(np.concatenate([*held, rows[:last]]))
            held = []
        elif held and (held[-1][-1, :2] != rows[0, :2]).any():
            yield links_of(np.concatenate(held))
            held = []
        held.append(rows[last:])
    if held:
        yield links_of(np.concatenate(held))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(src, dst) links that join all distinct fingerprints within ``max_bits`` bits.

    Not every such pair has a link of its own, but each is connected by links.
    """
    masks = F.array(*[F.struct(F.lit(b).cast("tinyint").alias("band"), F.lit(k).alias("keep"), F.lit(f).alias("flip")) for b, k, f in variant_masks(max_bits)])
    name = fingerprints.columns[0]
    # The fingerprints alone fill few tasks; their variants are over a hundred times as many.
    spread = fingerprints.repartition(fingerprints.count() // EMITTED_AT_ONCE + 1)
    variants = spread.select(F.col(name).alias("point"), F.explode(masks).alias("m")).select(
        "m.band", F.col("point").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant"), "point"
    )
    met = variants.repartition("band", "variant").sortWithinPartitions("band", "variant", "point")
    return met.mapInArrow(lambda batches: _verified_links(batches, max_bits), "src long, dst long").distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: doc_id, row_key, fingerprint (hex) and component_id.

    ``component_id`` is the least id reachable over links, the document's own
    included; NULL ids count only where a group has no other.  ``row_key`` is
    a hash of id and text that tells documents with the same id apart.
    Repeated rows give repeated results; an empty table gives none.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    marked = stored(with_fingerprints(rows, "text", shingle_words).drop("text"), "fingerprints")
    points = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(points.select("simhash"), max_bits))
    rooted = points.join(components.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "root", F.coalesce("component", "simhash")
    )
    rooted = stored(rooted.select("simhash", "root", "least_id"), "fingerprint-roots")
    least = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "component-ids")
    labels = stored(rooted.select("simhash", "root").join(least, "root").select("simhash", "component_id"), "fingerprint-labels")
    return marked.join(labels, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id", "row_key"
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates: that of the least id.

    Among rows with the same least id, the least ``row_key`` stays, once.
    All columns are kept.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    chosen = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    )
    keys = chosen.select(F.col("first.row_key").alias("_row_key"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(doc_id, text).alias("_row_key"))
    return rows.join(keys, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select("row.*")
