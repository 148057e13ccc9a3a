"""Token ids of texts in a sentencepiece vocabulary, each with the bytes it stands for.

A text is first normalised: at every place the longest entry of the model's
compiled character map is replaced.  Each byte that comes out remembers the
byte of the text it came from.  The pieces are then found in the normalised
text, and their ends lead back through that record to spans of the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from claimflow.llm.text import bound_batches

#: Appended to a serialized model, these fields of its normaliser replace earlier ones: no character map,
#: no blank put in front, no blanks removed.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_BLANK = ord(" ")


class Normaliser:
    """The normaliser of a model: character map, blank in front, surplus blanks and the sign for a blank."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceNormalizer(model_proto=model)
        try:
            self.entries = dict(library.Decompile())
        except RuntimeError:
            # The model has no character map.
            self.entries = {}
        self.longest = max(map(len, self.entries), default=0)
        last = 0x110000
        self.single, self.first, self.second = (np.zeros(last + 1, bool) for _ in range(3))
        self.single[[ord(k) for k in self.entries if len(k) == 1]] = True
        self.first[[ord(k[0]) for k in self.entries if len(k) > 1]] = True
        self.second[[ord(k[1]) for k in self.entries if len(k) > 1]] = True
        # What the model does with blanks shows in what it makes of a few.
        sample = library.Normalize("0  0")
        self.blank = sample[sample.rindex("0", 0, -1) + 1 : -1][:1].encode()
        self.trims = sample.count(self.blank.decode()) - sample.startswith(self.blank.decode()) == 1
        self.in_front = sample.startswith(self.blank.decode())
        if sample[-1] != "0":
            raise ValueError("models that put the blank after a word are not supported")

    def _replaced(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes after replacement, and where in ``data`` the character or run behind each one starts."""
        source = np.arange(len(data), dtype=np.int32)
        inside = (data & 0xC0) == 0x80
        if inside.any():
            source = np.maximum.accumulate(np.where(inside, 0, source))
        if not self.entries:
            return data, source
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        following = np.append(codes[1:], 0x110000)
        places = np.flatnonzero(self.single[codes] | (self.first[codes] & self.second[following]))
        starts = np.append(np.flatnonzero(~inside), len(data))
        out, origin, done = [], [], 0
        for place in places.tolist():
            if place < done:
                continue
            for size in range(min(self.longest, len(text) - place), 0, -1):
                new = self.entries.get(text[place : place + size])
                if new is not None:
                    new = np.frombuffer(new.encode(), np.uint8)
                    kept = slice(starts[done], starts[place])
                    out += [data[kept], new]
                    origin += [source[kept], np.full(len(new), starts[place], np.int32)]
                    done = place + size
                    break
        return np.concatenate([*out, data[starts[done] :]]), np.concatenate([*origin, source[starts[done] :]])

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the byte of ``text`` it came from."""
        given = np.frombuffer(text.encode(), np.uint8)
        data, source = self._replaced(text, given)
        end = len(given)
        if self.trims:
            blank = data == _BLANK
            surplus = blank & np.append(True, blank[:-1])
            if len(data) and blank[-1]:
                last = len(data) - int(np.argmin(blank[::-1])) if not blank.all() else 0
                end = int(source[last])
                surplus[last:] = True
            data, source = data[~surplus], source[~surplus]
        if self.in_front and len(data):
            data, source = np.append(np.uint8(_BLANK), data), np.append(source[:1], source)
        widths = np.where(data == _BLANK, len(self.blank), 1)
        return data.tobytes().replace(b" ", self.blank), np.append(np.repeat(source, widths), np.int32(end))


class Encoder:
    """Ids and source spans of texts, and texts from ids."""

    def __init__(self, model: bytes):
        self.normalise = Normaliser(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_NORMALISER)
        size = self.library.get_piece_size()
        single_byte = [self.library.is_byte(i) for i in range(size)]
        self.widths = np.array([1 if b else len(self.library.id_to_piece(i).encode()) for i, b in enumerate(single_byte)], np.int64)
        self.unknown = self.library.unk_id()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the begin and end id around them, and where the bytes behind each one begin and end."""
        normal, source = self.normalise(text)
        ids = self.pieces.encode(normal, return_type="numpy", num_threads=1)
        if (ids == self.unknown).any():
            # An unknown piece can have any length.
            spans = self.pieces.encode(normal, return_type="offset_mapping", return_bytes=True)["offsets"]
            ends = np.array([end for _, end in spans], np.int64)
        else:
            ends = np.cumsum(self.widths[ids])
        bounds = source[np.concatenate([[0, 0], ends, [-1]])]
        ids = np.concatenate([[self.library.bos_id()], ids, [self.library.eos_id()]])
        return ids.astype("<u4"), bounds[:-1], bounds[1:]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """A worker keeps the encoder for its next tasks."""
    return Encoder(model)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))


def encoded_texts(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id, ids, begins, ends and decoded.

    ``ids`` holds the token ids as little-endian 32-bit numbers, with the begin
    and end id.  Token i stands for the bytes from ``begins[i]`` to before
    ``ends[i]`` of the text; where several tokens spell one character, the
    last of them has its bytes.  ``decoded`` is the text that the ids give.

    A NULL text counts as empty and has only the begin and end id.  Repeated
    rows give repeated rows, and other columns are left out.  ``model`` is the
    path of a sentencepiece model, which only the driver needs to read.
    """
    bound_batches(docs.sparkSession)
    with open(model, "rb") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(content)
        for batch in batches:
            if batch.num_rows:
                found = [known.encode(text or "") for text in batch.column(1).to_pylist()]
                ids, begins, ends = zip(*found)
                decoded = pa.array([known.decode(i) for i in ids], pa.string())
                columns = [batch.column(0), pa.array([i.tobytes() for i in ids], pa.binary()), _lists(begins), _lists(ends), decoded]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "begins", "ends", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids binary, begins array<int>, ends array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
