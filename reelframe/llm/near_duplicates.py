"""Groups of near-duplicate documents, found with ProbMinHash.

Distinct shingles of five words arrive at random times; each arrival falls
into one of REGISTERS, which keeps its first.  All weigh the same, so two
texts share a register's shingle as often as their Jaccard similarity says.
Registers are joined into bands; texts that share a band are compared shingle
by shingle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.components import components
from reelframe.llm.saved import saved
from reelframe.llm.tokens import Recent, kept

SHINGLE = 5            # words
SIMILARITY = 0.8
BANDS, ROWS = 32, 6    # of registers; at 0.8 all bands differ once in 16,000 pairs
REGISTERS = BANDS * ROWS
BLOCK_TEXTS = 1024     # texts that one task compares with as many others, about
BLOCK_SHINGLES = 4_000_000  # and their shingles, 32 MB
COLUMNS = 4096         # shingles that are counted together
AT_ONCE = 300_000      # shingles that are dealt to registers together
MEMO = 12 << 20        # bytes of hashed words that a worker keeps
_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingles:
    """Distinct shingles of texts as 64-bit hashes, with their counts.

    Words are lower-cased runs of letters, digits and underscores.  A text of
    fewer than five words is one shingle; one without words has none.
    """

    def __init__(self):
        self.memo = Recent(MEMO)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = _WORD.findall((text or "").lower())
        new = self.memo.lacking(set(words))
        self.memo.learn(new, [zlib.crc32(w.encode()) << 32 | zlib.adler32(w.encode()) for w in new])
        codes = np.fromiter(map(self.memo.known.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE, len(codes))
        if not width:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        n = len(codes) - width + 1
        h = _mixed(codes[:n])
        for i in range(1, width):
            h = _mixed(h * _ODD + codes[i:n + i])
        return np.unique(h, return_counts=True)


def signatures(shingles: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The shingle that each register of each text keeps, texts by registers."""
    texts = len(shingles)
    first = np.full(texts * REGISTERS, np.inf)
    kept = np.zeros(texts * REGISTERS, np.uint64)
    text = np.repeat(np.arange(texts), [len(s) for s in shingles])
    shingle, weight = np.concatenate(shingles), np.concatenate(weights)
    time, arrival = np.zeros(len(shingle)), 0
    while len(shingle):
        arrival += 1
        chance = _mixed(shingle + np.uint64(arrival * int(_ODD) % 2 ** 64))
        time = time - np.log(((chance >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52) / weight
        register = text * REGISTERS + (_mixed(chance) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        kept[register[won]] = shingle[won]
        # A shingle is done once its next arrival would be too late everywhere.
        going = np.unique(text)
        latest = np.full(texts, -1.0)
        latest[going] = first.reshape(texts, REGISTERS)[going].max(1)
        on = time < latest[text]
        shingle, weight, time, text = shingle[on], weight[on], time[on], text[on]
    return kept.reshape(texts, REGISTERS)


def bands(values: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The hash of each band of each text; none for a text without words.

    A shingle weighs the same however often it occurs, as in the similarity
    that links texts; a block that one copy repeats doesn't set them apart.
    Only as many texts are held as are dealt to registers together.
    """
    out, group, size = [], [], 0

    def close() -> None:
        full = [s for s in group if len(s)]
        kept = signatures(full, [np.ones(len(s)) for s in full]) if full else np.empty((0, REGISTERS), np.uint64)
        h = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            h = _mixed(h * _ODD + kept[:, row::ROWS])
        hashed = iter(h.view(np.int64))
        out.extend(next(hashed) if len(s) else np.empty(0, np.int64) for s in group)

    for shingles, _ in values:
        if size + len(shingles) > AT_ONCE:
            close()
            group, size = [], 0
        group.append(shingles)
        size += len(shingles)
    close()
    return out


def similar(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays of distinct shingles."""
    if not len(a) or not len(b) or min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return shared / (len(a) + len(b) - shared)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of texts whose shingles are similar enough."""
    @F.arrow_udf("double")
    def measured(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(left, right)], pa.float64())

    left = sets.select(F.col("_text").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("_text").alias("b"), F.col("shingles").alias("_b"))
    return pairs.join(left, "a").join(right, "b").filter(measured("_a", "_b") >= threshold).select("a", "b")


def _labelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with the label of their text's group; a text alone is its own."""
    return rows.join(groups, F.col("_text") == F.col("node"), "left").select(
        *rows.columns, F.coalesce("label", "_text").alias("label"))


def shared_counts(own: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of own shares with each of the others."""
    rows = np.repeat(np.arange(len(own) + len(others)), [len(s) for s in [*own, *others]])
    _, codes, counts = np.unique(np.concatenate([*own, *others]), return_inverse=True, return_counts=True)
    # A shingle of one text alone is shared by none.
    common = counts > 1
    kept = common[codes]
    rows, codes = rows[kept], (np.cumsum(common) - 1)[codes[kept]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    out = np.zeros((len(own), len(others)), np.float32)
    for at in range(0, int(common.sum()), COLUMNS):
        part = slice(*np.searchsorted(codes, [at, at + COLUMNS]))
        held = np.zeros((len(own) + len(others), COLUMNS), np.float32)
        held[rows[part], codes[part] - at] = 1
        out += held[:len(own)] @ held[len(own):].T
    return out


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) of enough true cells to connect all that they connect."""
    rows, columns, out = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool), []
    for start in range(len(rows)):
        going = [start] if rows[start] else []
        rows[start] = False
        while going:
            row = going.pop()
            reached = np.flatnonzero(linked[row] & columns)
            columns[reached] = False
            out += [(row, c) for c in reached.tolist()]
            for c in reached.tolist():
                more = np.flatnonzero(linked[:, c] & rows)
                rows[more] = False
                out += [(r, c) for r in more.tolist()]
                going += more.tolist()
    return out


def _compared_in_blocks(buckets: DataFrame, sets: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all similar texts of each band.

    In a band whose texts aren't all connected yet, two unconnected texts may
    still be similar.  One of them then lies outside the band's largest group,
    so those outside are compared with all.  Both sides are dealt into blocks
    of bounded size, and each task compares two blocks at once.  It returns no
    more links than the blocks have texts, however many are similar.
    """
    named = _labelled(buckets, groups)
    sized = named.join(sets.select("_text", F.size("shingles").alias("size")), "_text")
    bands_ = (sized.groupBy("band", "label")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("_text")).alias("same"))
              .groupBy("band").agg(F.max(F.struct("n", "label", "size")).alias("largest"), F.sum("n").alias("n"),
                                   F.sum("size").alias("size"), F.bit_xor("same").alias("same"))
              # Two texts alone have been compared already: one is the centre.
              .filter("n > largest.n AND n > 2")
              # Bands that hold the same texts are compared once.
              .dropDuplicates(["n", "size", "same"]))

    def blocks(n: str, size: str) -> Column:
        return F.ceil(F.greatest(F.expr(n) / BLOCK_TEXTS, F.expr(size) / BLOCK_SHINGLES))

    bands_ = bands_.select("band", F.col("largest.label").alias("largest"), blocks("n", "size").alias("columns"),
                           blocks("n - largest.n", "size - largest.size").alias("rows"))
    waiting = saved(named.join(bands_, "band"), "waiting")

    def dealt(mine: str, theirs: str) -> tuple[Column, Column]:
        place = F.pmod(F.xxhash64("_text", "band"), F.col(mine))
        return place.alias(mine), F.explode(F.sequence(F.lit(0).cast("long"), F.col(theirs) - 1)).alias(theirs)

    inside = waiting.filter("label <> largest").select("band", "_text", F.lit(True).alias("own"), *dealt("rows", "columns"))
    whole = waiting.select("band", "_text", F.lit(False).alias("own"), *dealt("columns", "rows"))

    def compare(block: pa.Table) -> pa.Table:
        own = block["own"].to_numpy()
        texts = block["_text"].to_numpy()
        shingles = [s.values.to_numpy() for s in block["shingles"]]
        left, right = np.flatnonzero(own), np.flatnonzero(~own)
        links = []
        if len(left) and len(right):
            sizes = np.array([len(s) for s in shingles], np.float64)
            shared = shared_counts([shingles[i] for i in left], [shingles[i] for i in right]).astype(np.float64)
            total = sizes[left][:, None] + sizes[right][None, :] - shared
            links = spanning((shared > 0) & (shared / np.maximum(total, 1) >= threshold))
        return pa.table({"a": pa.array([texts[left[r]] for r, _ in links], pa.int64()),
                         "b": pa.array([texts[right[c]] for _, c in links], pa.int64())})

    return (inside.unionByName(whole).join(sets, "_text").groupBy("band", "rows", "columns")
            .applyInArrow(compare, "a long, b long").filter("a <> b").distinct())


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: key, _text (a hash of its text), _group (the label
    of its group, where documents alone are their own group) and class_id, the
    group's least key.

    Texts belong together if their similarity is at least the threshold, or
    if other texts connect them so.  Equal texts, also null and empty ones,
    always do, and are compared with others once.  Groups without any key
    have a null class_id, and where keys repeat, groups can share one; labels
    are never shared.
    """
    @F.arrow_udf("array<long>")
    def to_bands(texts: pa.Array) -> pa.Array:
        own = kept(Shingles)
        return pa.array(bands(own.of(t.as_py()) for t in texts), pa.list_(pa.int64()))

    docs = df.select(key, F.coalesce(text, F.lit("")).alias("_t")).withColumn("_text", F.xxhash64("_t"))
    signed = saved(docs.select(key, "_text", to_bands("_t").alias("bands")), "signatures")
    texts = signed.groupBy("_text").agg(F.first("bands").alias("bands"))
    found = texts.select("_text", F.explode("bands").alias("band"))
    shared = found.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = saved(found.join(shared, "band"), "buckets")

    @F.arrow_udf("array<long>")
    def to_shingles(values: pa.Array) -> pa.Array:
        own = kept(Shingles)
        return pa.array([own.of(t.as_py())[0].view(np.int64) for t in values], pa.list_(pa.int64()))

    # Of equal texts, the document with the least key stands for all.
    shown = (signed.join(buckets.select("_text").distinct(), "_text", "left_semi")
             .groupBy("_text").agg(F.min(key).alias("_shown")))
    sets = saved(docs.join(shown.hint("shuffle_hash"), "_text")
                 .filter(F.col(key).eqNullSafe(F.col("_shown"))).dropDuplicates(["_text"])
                 .select("_text", to_shingles("_t").alias("shingles")), "shingles")

    # First each text against the centre of each of its bands: the text that
    # shares bands most often.  Among copies of one text with different edits,
    # that is the original or the copy nearest to it, which most others match.
    meets = buckets.groupBy("_text").agg(F.sum("n").alias("meets"))
    centres = (buckets.join(meets, "_text").groupBy("band")
               .agg(F.max(F.struct("meets", "_text"))["_text"].alias("centre")))
    pairs = (buckets.join(centres, "band").filter("_text <> centre")
             .select(F.greatest("_text", "centre").alias("a"), F.least("_text", "centre").alias("b")).distinct())
    groups = saved(components(_verified(pairs, sets, threshold)), "groups")
    found = saved(_compared_in_blocks(buckets.select("band", "_text"), sets, groups, threshold), "links")
    if not found.isEmpty():
        known = groups.select(F.col("node").alias("a"), F.col("label").alias("b"))
        groups = saved(components(found.unionByName(known)), "groups")

    named = _labelled(signed.select(key, "_text"), groups).withColumnRenamed("label", "_group")
    least = named.groupBy("_group").agg(F.min(key).alias("class_id"))
    return named.join(least, "_group").select(key, "_text", "_group", "class_id")
