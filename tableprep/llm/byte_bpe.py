"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists the vocabulary's byte strings with their merge ranks.  The
model is written straight from it: each byte becomes one character, each piece
scores its negative rank, and the text is not normalised, so sentencepiece
merges in rank order.  Texts are split by a pattern first and each part is
encoded on its own; piece ids are the ranks.  Decoding maps ids back to bytes.

A null or empty text has no ids; no ids decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.storage import table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts whose ids a worker remembers.
REMEMBERED = 300_000

_AS_CHARACTER = {byte: 0x100 + byte for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return [piece for _, piece in ranked]


def _characters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_AS_CHARACTER)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a non-negative integer, or a 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialised_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of the vocabulary."""
    pieces = [_field(1, _characters(p).encode()) + _field(2, -float(rank)) for rank, p in enumerate(vocabulary)]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    trainer = _field(3, 2) + _field(4, len(vocabulary) + 1) + _field(40, len(vocabulary))  # BPE; size; id of <unk>
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # no begin, end or padding piece
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in [*pieces, unknown]) + _field(2, trainer) + _field(3, as_it_is)


class Encoder:
    """Encodes texts; made once for each Python worker."""

    def __init__(self, model: bytes, pattern: str = PATTERN):
        import regex
        import sentencepiece

        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        parts = self.split(text)
        new = list(set(parts).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, list(set(parts))
            self.known.update(zip(new, self.model.encode([_characters(p.encode()) for p in new], num_threads=1)))
        return list(chain.from_iterable(map(self.known.__getitem__, parts)))


def encode(spark: SparkSession, text: Column, vocabulary: list[bytes]) -> Column:
    """The ids of a text as an array."""
    model = spark.sparkContext.broadcast(serialised_model(vocabulary))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model.value)
        for texts in batches:
            found = [pa.array(encoder.encode(t.as_py() or ""), pa.int32()) for t in texts]
            offsets = [0]
            for x in found:
                offsets.append(offsets[-1] + len(x))
            values = pa.concat_arrays(found) if found else pa.array([], pa.int32())
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return ids(text)


def decode(spark: SparkSession, ids: Column, vocabulary: list[bytes]) -> Column:
    """The bytes that an array of ids stands for."""
    pieces = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = pieces.value.__getitem__
        for arrays in batches:
            yield pa.array([b"".join(map(piece, x.values.to_numpy() if x.is_valid else ())) for x in arrays], pa.binary())

    return text(ids)


def encoded(documents: DataFrame, vocabulary: list[bytes], text: str = "text") -> DataFrame:
    """Replace the text of each row by its ``ids`` and their number, ``n_tokens``."""
    ids = encode(documents.sparkSession, F.col(text), vocabulary)
    kept = documents.drop("ids", "n_tokens").withColumn("ids", ids).drop(text)
    return kept.withColumn("n_tokens", F.size("ids").cast("bigint"))


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the bytes that they decode to."""
    vocabulary = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encoded(table(spark, tables, "documents").select("doc_id", "text"), vocabulary)
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
