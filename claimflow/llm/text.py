"""Words and hashes of many texts at once, as numpy arrays.

Texts are joined with line feeds into blocks of bounded size, and each block
is handled with a few array operations instead of a loop over its words.
White space is the ASCII set (space, tab to carriage return), so splitting
UTF-8 bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text handled at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 16

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


#: Bytes of texts sent to a Python worker at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound what is sent to Python workers by bytes, for texts can be long, and not by rows alone.

    Sets ``spark.sql.execution.arrow.maxBytesPerBatch`` for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL gives no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with at most ``limit`` bytes, or one text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, a line feed after each, and where each text starts (and the end)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), starts


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a block that ends in white space."""
    space = np.concatenate([[True], IS_SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(n: int, base: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(1 << max(12, int(n - 1).bit_length()), np.uint64(base % 2**64))
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``codes``; equal ranges have equal hashes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(len(codes), _BASE), out=sums[1:])
    back = _power_table(len(codes) + 1, pow(_BASE, -1, 2**64))
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The number that stands for each byte in :func:`range_hashes`."""
    return _BYTE_CODES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(byte_codes(data), starts, ends)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring values."""
    first = np.arange(max(0, len(values) - width + 1))
    return range_hashes(values, first, first + width) if len(first) else np.empty(0, np.uint64)


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the column type Spark has for 64 bits."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``width`` places from one of ``starts``."""
    starts = np.unique(starts)
    steps = np.zeros(length + 1, np.int64)
    steps[starts] += 1
    steps[starts[starts + width <= length] + width] -= 1
    return np.cumsum(steps[:-1]) > 0
