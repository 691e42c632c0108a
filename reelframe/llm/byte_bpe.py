"""Encode texts to byte-level BPE ids with character spans, and decode them."""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelframe.llm.tokens import encoder, tokenizer_settings, vocabulary_bytes


class ByteTable:
    """The bytes of every id, laid end to end for lookups by numpy."""

    def __init__(self, settings: str):
        tokens = vocabulary_bytes(Tokenizer.from_str(settings))
        size = max(tokens) + 1
        self.tokens = [tokens.get(i, b"") for i in range(size)]
        self.lengths = np.fromiter(map(len, self.tokens), np.int64, size)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def spans(self, ids: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last.

        A character split between tokens belongs to every token that holds
        one of its bytes, so neighbouring spans may overlap by one.
        """
        ends = np.cumsum(self.lengths[ids])
        begins = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        character = np.cumsum(begins)
        return character[ends - self.lengths[ids]] - 1, character[ends - 1]


@functools.lru_cache(maxsize=2)
def byte_table(settings: str) -> ByteTable:
    return ByteTable(settings)


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
           spans: str | None = None) -> DataFrame:
    """Add the token ids of a text column, and each token's character span.

    A null text has null ids, an empty text none.  Rows, their order within
    tasks and all other columns stay; a column named as a new one is replaced.
    """
    settings = df.sparkSession.sparkContext.broadcast(tokenizer_settings(vocabulary))

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        own = encoder(settings.value)
        return pa.array([None if t is None else np.frombuffer(own.encode(t), "<i4")
                         for t in texts.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def to_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
        table = byte_table(settings.value)
        out = []
        for t, i in zip(texts.to_pylist(), found.to_pylist()):
            if t is None:
                out.append(None)
                continue
            starts, ends = table.spans(np.array(i, np.int64), t.encode())
            out.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    out = df.withColumn(ids, to_ids(F.col(text)))
    return out.withColumn(spans, to_spans(F.col(text), F.col(ids))) if spans else out


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", data: str = "data",
           text: str | None = None) -> DataFrame:
    """Add the bytes that an id column stands for, and them as text.

    Characters whose bytes lie in several tokens come out whole; bytes that
    are no UTF-8, as where a sequence begins inside a character, become
    U+FFFD in the text and stay as they are in the bytes.  Null ids give null.
    """
    settings = df.sparkSession.sparkContext.broadcast(tokenizer_settings(vocabulary))

    @F.arrow_udf("binary")
    def to_bytes(found: pa.Array) -> pa.Array:
        table = byte_table(settings.value)
        return pa.array([None if i is None else table.decode(np.array(i, np.int64))
                         for i in found.to_pylist()], pa.binary())

    @F.arrow_udf("string")
    def to_text(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v.decode("utf-8", "replace")
                         for v in values.to_pylist()], pa.string())

    out = df.withColumn(data, to_bytes(F.col(ids)))
    return out.withColumn(text, to_text(F.col(data))) if text else out


def round_trip(df: DataFrame, vocabulary: str, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Encode each text, decode its ids again, and return both digests.

    Columns: key, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256, n_bytes, exact (the decoded bytes are
    the text's).  A null text counts as empty.  One row per input row; ids
    and bytes stay in the task that makes them.
    """
    settings = df.sparkSession.sparkContext.broadcast(tokenizer_settings(vocabulary))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long, exact boolean")
    def digests(texts: pa.Array) -> pa.Array:
        own, table = encoder(settings.value), byte_table(settings.value)
        rows = []
        for value in texts:
            t = value.as_py() or ""
            ids = own.encode(t)
            data = table.decode(np.frombuffer(ids, "<u4"))
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(data).hexdigest(), len(data), data == t.encode()))
        return struct_array(rows, [("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                   ("decoded_sha256", pa.string()), ("n_bytes", pa.int64()),
                                   ("exact", pa.bool_())])

    return df.select(F.col(key), digests(F.col(text)).alias("_r")).select(key, "_r.*")


def struct_array(rows: list[tuple], fields: list[tuple]) -> pa.Array:
    """Rows as one Arrow struct array with these fields."""
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.StructArray.from_arrays(
        [pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], names=[n for n, _ in fields])
