"""Remove passages that occur more than once, down to the byte.

A byte goes when a string of LENGTH bytes around it also begins anywhere
else.  That is what a suffix array finds by prefix doubling: rank all
positions by their first bytes, then by pairs of ranks at growing offsets,
until a position is unique or the length is reached.  Ranking every byte
position would write many times the texts' size, so positions are first
ranked in runs:

1. In each string of LENGTH bytes, its least string of ANCHOR bytes is the
   anchor, wherever the string stands.  Neighbouring positions share their
   anchor, and form one run.  Runs whose anchor is unique are done.
2. Runs that are equal over all their bytes repeat as a whole.
3. What is left has some bytes in common and others not.  There the same is
   done for ever fewer neighbouring positions, down to single ones, with one
   run for each different text.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.byte_bpe import struct_array
from reelframe.llm.saved import dropped, saved

LENGTH = 200
ANCHOR = 64
WIDTHS = (16, 1)  # neighbouring positions that are ranked together after the runs
BLOCK = (1 << 20) - 1024  # positions looked at together, so that long texts need little memory
_BITS = np.uint64(20)
_ODD = np.uint64(0xA0761D6478BD642F)


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, and a random
    value for each byte."""
    base = 0x9E3779B97F4A7C15
    size = BLOCK + LENGTH + 1
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    values = np.random.default_rng(5).integers(1, 2 ** 64, 256, np.uint64)
    return np.cumprod(up), np.cumprod(down), values


def _sums(data: np.ndarray) -> np.ndarray:
    up, _, values = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], the same wherever they stand."""
    h = (sums[end] - sums[start]) * _powers()[1][start]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def runs(data: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> np.ndarray:
    """Columns (anchor's hash, hash of all bytes, first position, shape) of
    the runs of positions at which a string of `length` bytes begins.  The
    shape holds the anchor's and the last position's distance to the first."""
    found = []
    whole = np.frombuffer(data, np.uint8)
    for begin in range(0, len(data) - length + 1, BLOCK):
        block = whole[begin:begin + BLOCK + length - 1]
        sums = _sums(block)
        at = np.arange(len(block) - anchor + 1)
        hashes = _hashes(sums, at, at + anchor)
        # Hash and position in one number: the least one is the leftmost anchor.
        least = (hashes >> _BITS << _BITS) | at.astype(np.uint64)
        width, wanted = 1, length - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        place = (least[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
        shape = (place - first) << 10 | (last - first)
        full = _hashes(sums, first, last + length) ^ (shape.astype(np.uint64) * _ODD)
        found.append(np.stack([hashes[place].view(np.int64), full.view(np.int64), first + begin, shape]))
    return np.concatenate(found, 1) if found else np.empty((4, 0), np.int64)


def parts(data: bytes, anchor: int, shape: int, low: int, high: int, width: int,
          length: int = LENGTH) -> np.ndarray:
    """Columns (hash of what all positions share, hash of all their bytes,
    first position, span to the last) of a run's positions low to high, in
    groups of `width` by their distance to the anchor.

    data holds the run's bytes, and positions count from its beginning.
    """
    sums, place = _sums(np.frombuffer(data, np.uint8)), shape >> 10
    group = np.arange((place - high) // width, (place - low) // width + 1)
    top = place - group * width
    first, last = np.maximum(low, top - width + 1), np.minimum(high, top)
    full = _hashes(sums, first, last + length)
    if width == 1:
        return np.stack([np.full(len(group), anchor), full.view(np.int64), first, first - first])
    shared = _hashes(sums, top, top - width + 1 + length) ^ (group.astype(np.uint64) * _ODD)
    edges = ((top - first) << 10 | (top - last)).astype(np.uint64) * _ODD
    return np.stack([shared.view(np.int64), (full ^ edges).view(np.int64), first, last - first])


def _lists(rows: list[np.ndarray], names: list[str]) -> pa.Array:
    """One list of structs per row from its columns."""
    ends = np.cumsum([0] + [r.shape[1] for r in rows])
    columns = np.concatenate(rows, 1) if rows else np.empty((len(names), 0), np.int64)
    kinds = [pa.int64()] * 2 + [pa.int32()] * 2
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds)], names=names))


def _kept(text: str, cover: list[tuple[int, int]]) -> tuple:
    data = text.encode()
    edges = np.zeros(len(data) + 1, np.int32)
    if cover:
        starts, ends = np.array(cover, np.int64).T
        np.add.at(edges, starts, 1)
        np.subtract.at(edges, ends, 1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()


def _ranked(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose text `whole` occurs again, and one row for each text that
    shares `common`, but not all, with another."""
    own = F.struct(*[c for c in rows.columns if c not in ("common", "whole")])
    texts = saved(rows.groupBy("common", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(own).alias("shown")), name)
    same = rows.join(texts.filter("copies > 1").select("common", "whole"), ["common", "whole"])
    mixed = texts.groupBy("common").count().filter("count > 1").select("common")
    return same, texts.join(mixed, "common").select("common", "shown.*")


def repeated_spans(df: DataFrame, length: int = LENGTH) -> DataFrame:
    """From (_row, _text): per text with repeats, _row and _spans, the byte
    ranges (end exclusive) that strings repeated elsewhere cover.  Ranges may
    overlap."""
    @F.arrow_udf("array<struct<common:long,whole:long,first:int,shape:int>>")
    def to_runs(texts: pa.Array) -> pa.Array:
        return _lists([runs((t.as_py() or "").encode(), length) for t in texts],
                      ["common", "whole", "first", "shape"])

    every = saved(df.select("_row", F.inline(to_runs("_text"))), "runs")
    again = every.groupBy("common").count().filter("count > 1").select("common")
    left = saved(every.join(again, "common"), "repeated-runs")
    dropped(every)
    same, unsure = _ranked(left, "run-texts")
    found = [same.select("_row", F.col("first").alias("start"),
                         (F.col("first") + F.col("shape").bitwiseAND(1023) + length).alias("end"))]

    # The bytes of the runs in doubt, so that texts needn't be read again for each width.
    @F.arrow_udf("array<binary>")
    def to_bytes(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for t, ranges in zip(texts, wanted):
            data = (t.as_py() or "").encode()
            out.append([data[r["first"]:r["first"] + (r["shape"] & 1023) + length] for r in ranges.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    wanted = unsure.groupBy("_row").agg(F.collect_list(F.struct("first", "shape", "common")).alias("_runs"))
    data = (df.join(wanted.hint("shuffle_hash"), "_row")
            .select("_row", F.inline(F.arrays_zip("_runs", to_bytes("_text", "_runs").alias("data")))))
    data = saved(data.select("_row", F.col("_runs.first").alias("run"), "_runs.shape", "_runs.common", "data"), "run-bytes")

    @F.arrow_udf("array<struct<common:long,whole:long,first:int,span:int>>")
    def to_parts(values: pa.Array, anchors: pa.Array, shapes: pa.Array, ranges: pa.Array, widths: pa.Array) -> pa.Array:
        rows = []
        for value, anchor, shape, wanted, width in zip(*(x.to_pylist() for x in (values, anchors, shapes, ranges, widths))):
            rows.append(np.concatenate([parts(value, anchor, shape, r["low"], r["high"], width, length) for r in wanted], 1))
        return _lists(rows, ["common", "whole", "first", "span"])

    ranges = F.array(F.struct(F.lit(0).alias("low"), F.col("shape").bitwiseAND(1023).alias("high")))
    doubt = data.withColumn("ranges", ranges)
    for width in WIDTHS:
        rows = saved(doubt.select("_row", "run", F.inline(to_parts("data", "common", "shape", "ranges", F.lit(width)))), "parts")
        same, unsure = _ranked(rows, "part-texts")
        start = F.col("run") + F.col("first")
        found.append(same.select("_row", start.alias("start"), (start + F.col("span") + length).alias("end")))
        ranges = unsure.groupBy("_row", "run").agg(F.collect_list(F.struct(
            F.col("first").alias("low"), (F.col("first") + F.col("span")).alias("high"))).alias("ranges"))
        doubt = data.join(ranges, ["_row", "run"])
    spans = found[0].unionByName(found[1]).unionByName(found[2])
    return spans.groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Add n_bytes, n_removed, n_spans and kept (the remaining bytes) to all rows.

    Every byte is removed that a string of `length` bytes covers which also
    begins elsewhere, in the same or another text; all copies go.  Strings are
    compared as UTF-8 in the given texts and never cross their ends.  A null
    text counts as empty.  Keys may be null or repeat: rows are told apart by
    a 64-bit hash of key and text, and equal rows are copies of each other.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    kept = [c for c in df.columns if c not in new]
    row = max(["_", *df.columns], key=len) + "_row"  # no column has this name
    own = df.withColumn(row, F.xxhash64(key, text))
    spans = repeated_spans(own.select(F.col(row).alias("_row"), F.col(text).alias("_text")), length)

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, covers: pa.Array) -> pa.Array:
        rows = [_kept(t.as_py() or "", [(c["start"], c["end"]) for c in cover.as_py() or ()])
                for t, cover in zip(texts, covers)]
        return struct_array(rows, [(n, pa.binary() if n == "kept" else pa.int64()) for n in new])

    spans = spans.withColumnsRenamed({"_row": row, "_spans": row + "_spans"})
    return (own.join(spans.hint("shuffle_hash"), row, "left")
            .select(*kept, cut(F.col(text), F.col(row + "_spans")).alias(row)).select(*kept, f"{row}.*"))


def whole_characters(kept: Column) -> Column:
    """Remaining bytes as text, without the rest of characters cut in two."""
    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v.decode("utf-8", "ignore") for v in values.to_pylist()], pa.string())

    return decoded(kept)
