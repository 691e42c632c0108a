"""Find words that stand together more often than their own counts suggest.

Texts are dealt into shards of one language.  Each shard is indexed over word
numbers, so that its phrases are enumerated with their counts by extending
shorter ones to the left or right; the shards' counts are summed.  Phrases of
one length are counted before the next, since what is rare everywhere needs
no longer phrases.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.saved import dropped, saved, shuffle_partitions

LEAST = 10             # occurrences of a phrase
SHARD_WORDS = 250_000  # a worker holds so many for each language
INDEX_WORDS = 500_000  # words of a long text that are indexed at once
FILTER_BITS = 28  # 2 ** 28 bits are 32 MB, whatever the number of phrases
_END = b"\xff"    # stands for the end of a piece; no text has this byte
_ENDS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d", _END * 10)


@dataclass
class Found:
    """Phrases of one length: their words, one row each, where their rows
    begin in either order of the index, and how often each occurs."""

    words: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    n: np.ndarray


class Side:
    """One direction of the index: all places of a word sequence in the order
    of the words from there on, up to a depth; the word before each place; and
    the row at which that word's own place comes."""

    def __init__(self, words: np.ndarray, depth: int):
        most = int(words.max(initial=0)) + 1
        place, limit = words, most
        for i in range(1, depth):
            if limit * most >= 2 ** 63:
                place = np.unique(place, return_inverse=True)[1]
                limit = len(place)
            place, limit = place * most + np.roll(words, -i), limit * most
        self.before = np.roll(words, 1)[np.argsort(place)]
        self.row = np.empty(len(words), np.int64)
        self.row[np.argsort(self.before, kind="stable")] = np.arange(len(words))


class PhraseIndex:
    """A bidirectional Burrows-Wheeler index over word numbers.

    0 stands between pieces and for words that no phrase may hold.  Phrases of
    at most `depth` words can be enumerated.
    """

    def __init__(self, words: np.ndarray, depth: int):
        # Every word has the same rows in both directions, since rows are sorted by it first.
        self.forward, self.backward = Side(words, depth), Side(words[::-1], depth)
        held, n = np.unique(words, return_counts=True)
        starts = np.cumsum(n) - n
        own = held > 0
        self.single = Found(held[own, None], starts[own], starts[own], n[own])

    def extended(self, phrases: Found, left: bool) -> Found:
        """All phrases that are one word longer on one side, with their counts."""
        side, start, other = ((self.forward, phrases.forward, phrases.backward) if left else
                              (self.backward, phrases.backward, phrases.forward))
        phrase = np.repeat(np.arange(len(start)), phrases.n)
        first = np.cumsum(phrases.n) - phrases.n
        rows = np.arange(len(phrase)) + (start - first)[phrase]
        words = side.before[rows]
        order = np.argsort(phrase * (int(words.max(initial=0)) + 1) + words)
        phrase, words, rows = phrase[order], words[order], rows[order]
        new = np.flatnonzero(np.append(True, (phrase[1:] != phrase[:-1]) | (words[1:] != words[:-1]))[:len(words)])
        n = np.diff(new, append=len(words))
        rows = np.minimum.reduceat(rows, new) if len(new) else rows
        # The longer phrases stand in the other order as their new words do.
        beside = other[phrase[new]] + new - first[phrase[new]]
        own = words[new] > 0
        phrase, word, row, beside = phrase[new][own], words[new][own, None], side.row[rows][own], beside[own]
        held = phrases.words[phrase]
        return (Found(np.hstack([word, held]), row, beside, n[own]) if left else
                Found(np.hstack([held, word]), beside, row, n[own]))


def shards(df: DataFrame, text: str, lang: str, size: int = SHARD_WORDS) -> DataFrame:
    """Rows of lang, words (distinct), counts and codes: the texts of a shard
    as positions in words, from 1 on, with 0 between pieces.

    Shards are filled where the texts lie; one is full as soon as it has
    `size` words, so only a single text can make it larger.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def begin() -> tuple[defaultdict, list]:
            codes = defaultdict(count(1).__next__)
            codes[_END] = 0
            return codes, []

        def shard(name: str) -> pa.RecordBatch:
            known, texts = held.pop(name)
            codes = np.concatenate(texts)
            words = [w for w, c in known.items() if c]
            lists = [pa.array(words, pa.string()), pa.array(np.bincount(codes, minlength=len(words) + 1)[1:], pa.int32()),
                     pa.array(codes, pa.int32())]
            return pa.RecordBatch.from_arrays(
                [pa.array([name]), *(pa.ListArray.from_arrays([0, len(v)], v) for v in lists)],
                names=["lang", "words", "counts", "codes"])

        held, filled = {}, defaultdict(int)
        for batch in batches:
            for name, value in zip(batch[0], batch[1]):
                name = name.as_py()
                if name not in held:
                    held[name], filled[name] = begin(), 0
                codes, texts = held[name]
                found = value.as_py().encode().lower().translate(_ENDS).replace(_END, b" \xff ").split()
                texts.append(np.fromiter(map(codes.__getitem__, found), np.int32, len(found)))
                texts.append(np.zeros(1, np.int32))
                filled[name] += len(found)
                if filled[name] >= size:
                    yield shard(name)
        for name in list(held):
            yield shard(name)

    return (df.select(F.coalesce(lang, F.lit("und")), F.coalesce(text, F.lit("")))
            .mapInArrow(fill, "lang string, words array<string>, counts array<int>, codes array<int>"))


def numbered(dealt: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The words that occur often enough (lang, word, n, and a number that is
    unique over all languages), and the shards' texts in these numbers, with
    0 between pieces and for all other words."""
    words = dealt.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")).select(
        "shard", "lang", (F.col("code") + 1).alias("code"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    # The row within its task times the number of tasks, plus the task: unique, and small.
    parts, place = shuffle_partitions(dealt.sparkSession), F.monotonically_increasing_id()
    number = (place.bitwiseAND((1 << 33) - 1) * parts + F.shiftright(place, 33) + 1).cast("int")
    vocabulary = saved(words.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
                       .withColumn("number", number), "words")

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[c] for c in ("codes", "code", "number"))):
                codes, code, own = (a.values.to_numpy() for a in row)
                numbers = np.zeros(max(codes.max(), code.max()) + 1, np.int32)
                numbers[code] = own
                text = pa.array(numbers[codes])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(text)], text)], names=["words"])

    known = (words.join(vocabulary.select("lang", "word", "number"), ["lang", "word"])
             .groupBy("shard").agg(F.collect_list("code").alias("code"), F.collect_list("number").alias("number")))
    return vocabulary, dealt.select("shard", "codes").join(known, "shard").mapInArrow(renumber, "words array<int>")


def stretches(words: np.ndarray, size: int = INDEX_WORDS) -> Iterator[np.ndarray]:
    """A shard's text in stretches of about `size` words.  They are cut between
    pieces only, so that no phrase is lost; a single piece stays whole."""
    ends, begin = np.flatnonzero(words == 0) + 1, 0
    while begin < len(words):
        at = np.searchsorted(ends, begin + size)
        end = int(ends[at]) if at < len(ends) else len(words)
        yield words[begin:end]
        begin = end


def slots(words: np.ndarray) -> np.ndarray:
    """The bit that stands for each phrase in a filter."""
    h = np.full(len(words), words.shape[1], np.uint64)
    for i in range(words.shape[1]):
        h = (h ^ words[:, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return (h * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def filter_of(phrases: DataFrame, length: int) -> np.ndarray:
    """A filter that lets all these phrases through, and few others."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = slots(batch["words"].flatten().to_numpy().reshape(-1, length))
            yield pa.RecordBatch.from_arrays([pa.array(at >> 3), pa.array(np.left_shift(1, at & 7))], names=["byte", "bits"])

    found = (phrases.select("words").mapInArrow(bits, "byte long, bits long")
             .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    out[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return out


def counted(texts: DataFrame, length: int, least: int, known: list[Broadcast]) -> DataFrame:
    """words (their numbers) and n of the phrases of one length that occur
    often enough; known are the filters of all shorter ones, from 2 words on."""
    packed = [f"p{i}" for i in range(0, length, 2)]  # two words each

    def passing(number: np.ndarray, found: Found) -> Found:
        """Phrases whose beginning and end occur often enough too."""
        size = found.words.shape[1]
        if size < 3:
            return found
        bits, words = known[size - 3].value, number[found.words]
        own = np.ones(len(words), bool)
        for part in (words[:, 1:], words[:, :-1]):
            at = slots(part)
            own &= (bits[at >> 3] >> (at & 7) & 1).astype(bool)
        return Found(found.words[own], found.forward[own], found.backward[own], found.n[own])

    def enumerate_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # An index takes many times the memory of its text.
            for text in (part for row in batch["words"] for part in stretches(row.values.to_numpy())):
                number, words = np.unique(np.append(text, 0), return_inverse=True)
                index = PhraseIndex(words, length)
                found = index.single
                for size in range(2, length + 1):
                    found = passing(number, index.extended(found, left=size % 2 == 1))
                own = number[found.words].astype(np.int64)
                pairs = [own[:, i] << 32 | own[:, i + 1] if i + 1 < length else own[:, i] for i in range(0, length, 2)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, pairs), pa.array(found.n, pa.int64())], names=[*packed, "n"])

    words = F.array(*(c for i, p in enumerate(packed) for c in (
        (F.shiftright(p, 32), F.col(p).bitwiseAND((1 << 32) - 1)) if 2 * i + 1 < length else (F.col(p),))))
    return (texts.mapInArrow(enumerate_phrases, ", ".join(f"{p} long" for p in packed) + ", n long")
            .groupBy(*packed).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
            .select(words.cast("array<int>").alias("words"), "n"))


def counted_phrases(df: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3,
                    least: int = LEAST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words and phrases that occur often enough, each once per language.

    The first table has lang, word, number (unique over all languages) and n;
    the second words (their numbers) and n, for all phrases of 2 to `longest`
    words; the third lang and n, of all its words.
    """
    dealt = saved(shards(df, text, lang).withColumn("shard", F.monotonically_increasing_id()), "shards")
    totals = saved(dealt.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")), "totals")
    vocabulary, texts = numbered(dealt, least)
    texts = saved(texts, "texts")
    dropped(dealt)
    found, known = [], []
    for length in range(2, longest + 1):
        found.append(saved(counted(texts, length, least, known), "phrases"))
        if length < longest:
            known.append(df.sparkSession.sparkContext.broadcast(filter_of(found[-1], length)))
    dropped(texts)
    return vocabulary, functools.reduce(DataFrame.unionByName, found), totals


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = LEAST,
                 most: int = 2000, covered: int = 50) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Columns: lang (null counts as und), rank, phrase, a, l, r, n, score.  A
    phrase of 2 to `longest` words that occurs a times is cut into two parts
    that occur l and r times; score is a * a / (l * r) in millionths, rounded
    down, at the cut where it is least (the first of equal ones); n counts all
    words of the language.  A phrase is left out if one that holds it occurs
    at least `covered` percent as often.  Each language's `most` best phrases
    are returned, ties by a, then by phrase.  Words are separated by spaces
    and tabs, and phrases end at line breaks and .,;:!?; only A to Z are
    lower-cased.  Null and empty texts have no words.
    """
    vocabulary, phrases, totals = counted_phrases(df, text, lang, longest, least)
    known = (phrases.select(F.col("words").alias("part"), F.col("n").alias("f"))
             .unionByName(vocabulary.select(F.array("number").alias("part"), F.col("n").alias("f"))))

    # What a phrase holds without its first or last word is one word shorter.
    # Each occurrence of a longer phrase is one of those between, so these suffice.
    whole = phrases.select("words", F.col("n").alias("a"))
    longer = (whole.filter(F.size("words") > 2)
              .select("a", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"))
              .groupBy("words").agg(F.max("a").alias("longer")))
    kept = (whole.join(longer, "words", "left")
            .filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)))

    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    # Up to 10 ** 15 occurrences, all products fit 38 digits; `div` is exact on decimals.
    big = [F.col(c).cast("decimal(15,0)").alias(c) for c in "alr"]
    scored = (cuts.withColumn("part", F.expr("slice(words, 1, k)")).join(known.withColumnRenamed("f", "l"), "part")
              .withColumn("part", F.expr("slice(words, k + 1, size(words) - k)")).join(known.withColumnRenamed("f", "r"), "part")
              .select("words", "k", *big).withColumn("score", F.expr("(a * a * 1000000bd) div (l * r)"))
              .groupBy("words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("c")))
    written = (kept.select("words", F.posexplode("words").alias("at", "number")).join(vocabulary.drop("n"), "number")
               .groupBy("words").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
               .select("words", "lang", F.array_join("w.word", " ").alias("phrase")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(written, "words").select("lang", "phrase", "c.*")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
            .join(totals, "lang")
            .select("lang", *(F.col(c).cast("long").alias(c) if c != "phrase" else c for c in ("rank", "phrase", "a", "l", "r", "n", "score"))))


# The same for phrases of 2 and 3 words that occur at least 10 times.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT doc_id, coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
numbered AS (SELECT lang, row_number() OVER () AS p, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
words AS (SELECT lang, p, unnest(w) AS w1, generate_subscripts(w, 1) AS i FROM numbered),
runs AS (SELECT lang, w1, lead(w1) OVER o AS w2, lead(w1, 2) OVER o AS w3 FROM words WINDOW o AS (PARTITION BY p ORDER BY i)),
f1 AS (SELECT lang, w1, count(*) AS f FROM runs GROUP BY ALL),
f2 AS (SELECT lang, w1, w2, count(*) AS f FROM runs WHERE w2 IS NOT NULL GROUP BY ALL),
f3 AS (SELECT lang, w1, w2, w3, count(*) AS f FROM runs WHERE w3 IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
inner2 AS (SELECT lang, w1, w2, max(f) AS f FROM (
  SELECT lang, w1, w2, f FROM f3 UNION ALL SELECT lang, w2, w3, f FROM f3) GROUP BY ALL),
cuts AS (
  SELECT lang, b.w1 || ' ' || b.w2 AS phrase, 1 AS k, b.f AS a, x.f AS l, y.f AS r
  FROM f2 b JOIN f1 x USING (lang, w1) JOIN f1 y ON y.lang = b.lang AND y.w1 = b.w2 LEFT JOIN inner2 i USING (lang, w1, w2)
  WHERE b.f >= 10 AND (i.f IS NULL OR 100 * i.f < 50 * b.f)
  UNION ALL
  SELECT lang, t.w1 || ' ' || t.w2 || ' ' || t.w3, 1, t.f, x.f, y.f
  FROM f3 t JOIN f1 x USING (lang, w1) JOIN f2 y ON y.lang = t.lang AND y.w1 = t.w2 AND y.w2 = t.w3
  UNION ALL
  SELECT lang, t.w1 || ' ' || t.w2 || ' ' || t.w3, 2, t.f, x.f, y.f
  FROM f3 t JOIN f2 x USING (lang, w1, w2) JOIN f1 y ON y.lang = t.lang AND y.w1 = t.w3),
scored AS (SELECT *, (a::HUGEINT * a * 1000000) // (l::HUGEINT * r) AS score FROM cuts),
least AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM least)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN (SELECT lang, sum(f) AS n FROM f1 GROUP BY lang) USING (lang)
WHERE rank <= 2000
"""
