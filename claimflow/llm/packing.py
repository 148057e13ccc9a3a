"""Tokenized documents packed into sequences of a fixed length.

Pieces longer than a third of a sequence go in at most twice: the longest one
left is matched with the longest partner that still fits.  Shorter pieces
then go, longest first, where they leave the smallest gap.  Only documents
longer than a sequence are cut.

Pieces are dealt at random into groups of about ``GROUP_PIECES`` and each
group is packed by itself.  That is enough for nearly full sequences, and the
work and memory of a group stay the same at every corpus size.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.text import bound_batches
from claimflow.sources.tables import stored

GROUP_PIECES = 12_000
# How byte-level vocabularies of this family split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A fast function from texts to the ids of a byte-level tokenizer file; a worker keeps it for its next tasks.

    The names of special tokens are ordinary text in a document.
    """
    # These files write a byte as the character of its code, or as one from 256 on where that isn't printable.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(tokenizer_json)
    special = {token["content"] for token in content["added_tokens"]}
    ids = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ids, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text)
        except ValueError:
            # Its pattern search gives up on a million blanks in a row; the slower library does not.
            plain = Tokenizer.from_str(tokenizer_json)
            plain.encode_special_tokens = True
            return np.array(plain.encode(text, add_special_tokens=False).ids)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32 (and ids).

    A document is its token ids and ``end_id``; a NULL or empty text is the
    latter alone.  A longer document is cut so that only its first piece may
    be shorter than ``capacity``.  ``tokenizer`` is the path of a tokenizer
    file, which only the driver needs to read.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            rows, ids = [], []
            for at, text in enumerate(batch.column(1).to_pylist()):
                tokens = encode(text or "").astype("<u4").tobytes() + end
                total = len(tokens) // 4
                first = total - (total - 1) // capacity * capacity
                bounds = [0, *range(first, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = tokens[4 * a : 4 * b]
                    rows.append((at, piece, a, b - a, zlib.crc32(part)))
                    if keep_ids:
                        ids.append(part)
            table = np.array(rows, np.int64).reshape(-1, 5)
            columns = [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *(pa.array(table[:, i].copy()) for i in (2, 3, 4))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(ids, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, by matching long items and best fit for short ones."""
    waiting: dict[int, list[int]] = {}
    for item, length in enumerate(lengths.tolist()):
        waiting.setdefault(length, []).append(item)
    long_sizes = sum(1 << n for n in waiting if 3 * n > capacity)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps: dict[int, list[int]] = {}
    open_gaps, count = 0, 0

    def take(size: int) -> int:
        nonlocal long_sizes
        item = waiting[size].pop()
        if not waiting[size]:
            long_sizes &= ~(1 << size)
        return item

    while long_sizes:
        size = long_sizes.bit_length() - 1
        bins[take(size)] = count
        partners = long_sizes & ((1 << (capacity - size + 1)) - 1)
        if partners:
            second = partners.bit_length() - 1
            item = take(second)
            bins[item], offsets[item] = count, size
            size += second
        gaps.setdefault(capacity - size, []).append(count)
        open_gaps |= 1 << (capacity - size)
        count += 1

    for size in sorted((n for n in waiting if 3 * n <= capacity), reverse=True):
        for item in waiting[size]:
            fitting = open_gaps >> size
            if fitting:
                gap = size + (fitting & -fitting).bit_length() - 1
                place = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps &= ~(1 << gap)
            else:
                gap, place = capacity, count
                count += 1
            bins[item], offsets[item] = place, capacity - gap
            gaps.setdefault(gap - size, []).append(place)
            open_gaps |= 1 << (gap - size)
    return bins, offsets


def _in_groups(pieces: DataFrame, capacity: int, made: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Deal pieces into groups, pack each, and return what ``made`` makes of a packed group.

    A stored row number spreads repeated rows over the groups.
    """
    pieces = stored(pieces.withColumn("row_number", F.monotonically_increasing_id()), "token-pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def packed(group: pa.Table) -> pa.Table:
        bins, offsets = pack(group["length"].to_numpy(), capacity)
        base = group["pack_group"][0].as_py() << 32
        group = group.drop_columns(["pack_group"])
        return made(group.append_column("sequence_id", pa.array(bins + base)).append_column("offset", pa.array(offsets)))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "row_number"), F.lit(groups)).cast("long"))
    return dealt.drop("row_number").groupBy("pack_group").applyInArrow(packed, schema)


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The rows of :func:`token_pieces` with their sequence_id and offset.

    Offsets leave no gaps.  Repeated rows are packed as documents of their own.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return _in_groups(pieces, capacity, lambda group: group, schema)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per sequence: sequence_id, tokens, and the doc_ids in their order."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id, keep_ids=True)

    def sequences(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence = group["sequence_id"].to_numpy()
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        tokens = np.frombuffer(b"".join(group["ids"].to_pylist()), "<u4").astype(np.int32)
        token_ends = np.append(np.cumsum(group["length"].to_numpy()), 0)[np.append(first, len(sequence)) - 1].astype(np.int32)
        doc_ends = np.append(first, len(sequence)).astype(np.int32)
        return pa.table(
            {
                "sequence_id": sequence[first],
                "tokens": pa.ListArray.from_arrays(pa.array(token_ends), pa.array(tokens)),
                "doc_ids": pa.ListArray.from_arrays(pa.array(doc_ends), group["doc_id"].combine_chunks()),
            }
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _in_groups(pieces, capacity, sequences, f"sequence_id long, tokens array<int>, doc_ids array<{id_type}>")
