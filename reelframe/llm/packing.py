"""Pack documents into training sequences of one length with little padding."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.saved import saved
from reelframe.llm.tokens import fast_encoder, kept, tokenizer_settings

# Pieces that one task packs together: enough that a group's last, half-full
# sequences don't matter, and few enough for any task's memory.
GROUP_PIECES = 16_384


def cut_documents(df: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 1024,
                  key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most `capacity` ids: key, doc_tokens, start,
    length, ids_crc32, and with keep_ids the ids themselves.

    A document's ids are those of its whole text and end_id after them; all
    pieces but the last are full.  A null text counts as empty, so it is one
    piece that holds end_id alone.
    """
    settings = df.sparkSession.sparkContext.broadcast(tokenizer_settings(vocabulary))
    fields = [("doc_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.list_(pa.int32()))] * keep_ids
    kind = pa.list_(pa.struct(fields))

    @F.arrow_udf("array<struct<doc_tokens:long,start:long,length:long,ids_crc32:long"
                 + ",ids:array<int>" * keep_ids + ">>")
    def cut(texts: pa.Array) -> pa.Array:
        own, last = kept(fast_encoder, settings.value), end_id.to_bytes(4, "little")
        out = []
        for value in texts:
            data = own.encode(value.as_py() or "") + last
            row = []
            for at in range(0, len(data), 4 * capacity):
                part = data[at:at + 4 * capacity]
                piece = {"doc_tokens": len(data) // 4, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                if keep_ids:
                    piece["ids"] = np.frombuffer(part, "<i4")
                row.append(piece)
            out.append(row)
        return pa.array(out, kind)

    # Otherwise the optimizer would encode each text a second time, to filter
    # documents without pieces, of which there are none.
    once = cut.asNondeterministic()
    return df.select(F.col(key), once(F.col(text)).alias("_pieces")).select(key, F.inline("_pieces"))


class Bins:
    """A tournament tree over the free room of bins, most room at the root."""

    def __init__(self, most: int, capacity: int):
        self.leaves = 1 << max(most - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def first_fit(self, length: int) -> tuple[int, int]:
        """Put length into the first bin with room; its number and the room
        it had before."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < length:
                at += 1
        before = room[at]
        room[at] -= length
        bin_number = at - self.leaves
        while at > 1:
            at //= 2
            larger = max(room[2 * at], room[2 * at + 1])
            if room[at] == larger:
                break
            room[at] = larger
        return bin_number, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length, longest placed first."""
    bins = Bins(len(lengths), capacity)
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        numbers[i], before = bins.first_fit(int(lengths[i]))
        offsets[i] = capacity - before
    return numbers, offsets


def pack(pieces: DataFrame, capacity: int = 1024, seed: int = 7,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to `capacity` ids.

    Full pieces are sequences already.  The others are dealt at random, by
    their place in a saved table, into groups of about group_pieces rows;
    each group is packed first-fit decreasing by itself.  Equal, null or
    repeated keys don't matter, since no column decides the group.
    """
    table = saved(pieces, "pieces")
    full = F.col("length") >= capacity
    groups = max(1, -(-table.filter(~full).count() // group_pieces))
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    columns = [c for c in table.columns if c not in ("sequence_id", "offset")]
    new = [F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")]
    schema = table.select(*columns, *new).schema

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        numbers, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows[columns].assign(sequence_id=key[0] * 2 ** 32 + numbers, offset=offsets)

    packed = (table.filter(~full).select(*columns, F.pmod(place, F.lit(groups)).alias("_group"))
              .groupBy("_group").applyInPandas(pack_group, schema))
    alone = table.filter(full).select(*columns, *new).withColumn(
        "sequence_id", F.monotonically_increasing_id() + F.lit(1 << 62))
    return packed.unionByName(alone)


def sequences(packed: DataFrame, capacity: int = 1024, pad_id: int = 0) -> DataFrame:
    """The padded id sequences of packed pieces that kept their ids.

    Columns: sequence_id, ids (capacity long), starts (where each piece
    begins, for attention masks) and n_ids without padding.
    """
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten("_p.ids")
    return (packed.groupBy("sequence_id").agg(own.alias("_p"))
            .select("sequence_id",
                    F.concat(ids, F.array_repeat(F.lit(pad_id), F.lit(capacity) - F.size(ids))).alias("ids"),
                    F.col("_p.offset").alias("starts"), F.size(ids).alias("n_ids")))
