"""Exact top-k search by BM25 over documents taken in shards.

Documents stay where their counted terms were written; the queries, far fewer,
go to every task.  A task takes its documents a shard at a time, so that its
memory doesn't grow with its share of them.

Scores are first summed roughly, for a shard's frequent terms as a product of
matrices, and then exactly for the documents that can be among the k best, in
view of earlier shards too.  They use statistics of all documents, so
the shards' lists merge exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.saved import saved
from reelframe.llm.tokens import Recent, kept

K1, B = 1.2, 0.75
SHARD_TERMS = 1_000_000  # distinct terms of a shard's documents, summed, at most
QUERY_TERMS = 8_000_000  # terms of the queries answered in one pass, about
FREQUENT = 1024         # terms of a shard that are multiplied as a matrix
MEMO = 12 << 20         # bytes of hashed words that a worker keeps
TOGETHER = 64           # queries that are scored together
_WORD = re.compile(r"\w+")


class Queries(NamedTuple):
    """Queries' keys, their distinct terms in ascending order with a weight
    each, and the places of each query's terms among those, end to end."""

    keys: pa.Array
    terms: np.ndarray
    weights: np.ndarray
    codes: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, asked: pa.Table, key: str) -> Queries:
        own = asked["_asked"].combine_chunks()
        terms, weights = own.flatten().field("term").to_numpy(), own.flatten().field("idf").to_numpy()
        known, first, codes = np.unique(terms, return_index=True, return_inverse=True)
        return cls(asked[key].combine_chunks(), known, weights[first], codes.astype(np.int32),
                   np.append(0, np.cumsum(own.value_lengths().to_numpy())))


class Shard:
    """Documents in ascending order, with what each of their terms would add.

    texts are hashes of the documents' texts, sizes their numbers of distinct
    terms; terms and counts hold those of all documents, end to end.
    """

    def __init__(self, texts: np.ndarray, n_words: np.ndarray, sizes: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, mean: float, queries: Queries):
        self.texts, self.ends = texts, np.cumsum(sizes)
        order = np.argsort(terms, kind="stable")
        ordered = terms[order]
        self.bounds = np.append(np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])), len(terms))
        self.terms, found = ordered[self.bounds[:-1]], np.diff(self.bounds)
        self.codes = np.empty(len(terms), np.int32)
        self.codes[order] = np.repeat(np.arange(len(found), dtype=np.int32), found)
        docs = np.repeat(np.arange(len(sizes)), sizes)
        self.adds = counts * (K1 + 1) / (counts + (K1 * (1 - B + B * n_words / mean))[docs])
        self.queries = queries
        self.at = np.minimum(np.searchsorted(self.terms, queries.terms), len(self.terms) - 1)
        self.held = self.terms[self.at] == queries.terms
        self.weights = np.zeros(len(self.terms))
        self.weights[self.at[self.held]] = queries.weights[self.held]
        self.adds *= self.weights[self.codes]
        self.docs, self.rough = docs[order], self.adds[order]
        frequent = np.argsort(-found, kind="stable")[:FREQUENT]
        self.row = np.full(len(self.terms), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), len(sizes)), np.float32)
        for row, code in enumerate(frequent.tolist()):
            own = slice(self.bounds[code], self.bounds[code + 1])
            self.matrix[row, self.docs[own]] = self.rough[own]
        self.asked = np.zeros(len(self.terms), bool)

    def best(self, least: np.ndarray, k: int) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        """Each query's number and its k best (document, score), best first; of
        equal scores the lower document wins.  Scores below the query's least
        may be left out."""
        ends = self.queries.ends
        for first in range(0, len(least), TOGETHER):
            asked, frequent = [], np.zeros((min(TOGETHER, len(least) - first), len(self.matrix)), np.float32)
            for i in range(len(frequent)):
                own = self.queries.codes[ends[first + i]:ends[first + i + 1]]
                asked.append(self.at[own[self.held[own]]])
                rows = self.row[asked[i]]
                frequent[i, rows[rows >= 0]] = 1
            for i, scores in enumerate(frequent @ self.matrix):
                yield first + i, self._best(asked[i], scores, least[first + i], k)

    def _best(self, codes: np.ndarray, rough: np.ndarray, least: float, k: int) -> list[tuple[int, float]]:
        """rough has the scores by frequent terms alone."""
        rare = self.row[codes] < 0
        lists = [slice(a, b) for a, b in zip(self.bounds[codes[rare]].tolist(), self.bounds[codes[rare] + 1].tolist())]
        if lists:
            docs, adds = (np.concatenate([values[own] for own in lists]) for values in (self.docs, self.rough))
            rough = rough + np.bincount(docs, adds, len(rough))
        # Each sum is off by less than a 2**-23rd part per term.
        slack = 1 - (len(codes) + 8) * 2.0 ** -21
        needed = max(np.partition(rough, -k)[-k] if len(rough) > k else 0.0, least) * slack
        able = np.flatnonzero((rough >= needed) & (rough > 0))
        _, first, same = np.unique(self.texts[able], return_index=True, return_inverse=True)
        self.asked[codes] = True
        scores = []
        for doc in able[first].tolist():
            own = slice(self.ends[doc - 1] if doc else 0, self.ends[doc])
            # Correctly rounded, so that the order of terms can't set equal documents apart.
            scores.append(math.fsum(self.adds[own][self.asked[self.codes[own]]].tolist()))
        self.asked[codes] = False
        scores = np.array(scores)[same] if scores else np.empty(0)
        order = np.lexsort((able, -scores))[:k]
        return list(zip(able[order].tolist(), scores[order].tolist()))


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of at most `most` terms, or one row."""
    parts, held = [], 0
    for batch in batches:
        ends, at = np.cumsum(batch["_terms"].value_lengths().to_numpy()), 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            end = int(np.searchsorted(ends, before + most - held, "right"))
            if end <= at and parts:
                yield pa.Table.from_batches(parts)
                parts, held = [], 0
                continue
            end = max(end, at + 1)
            parts.append(batch.slice(at, end - at))
            held += int(ends[end - 1] - before)
            at = end
    if parts:
        yield pa.Table.from_batches(parts)


def _without_repeats(rows: pa.Table, by: list[str]) -> pa.Table:
    """Sorted rows without those that equal the row before in all columns of by."""
    if len(rows) < 2:
        return rows
    new = [pc.not_equal(rows[c].slice(1), rows[c].slice(0, len(rows) - 1)).to_numpy() for c in by]
    new = np.append(True, np.logical_or.reduce(new))
    return rows if new.all() else rows.filter(pa.array(new))


def counted_terms(df: DataFrame, key: str, text: str) -> DataFrame:
    """key, _text (a hash of the text), n_words and _terms: each distinct
    lower-cased word as a 64-bit hash, with its count."""
    @F.arrow_udf("n_words int, terms array<struct<term:long,tf:int>>")
    def count(texts: pa.Array) -> pa.Array:
        memo, sizes, ends, terms, counts = kept(Recent, MEMO), [], [0], [], []
        for value in texts:
            found = Counter(_WORD.findall((value.as_py() or "").lower()))
            new = memo.lacking(set(found))
            memo.learn(new, [int.from_bytes(blake2b(w.encode(), digest_size=8).digest(), "little", signed=True)
                             for w in new])
            terms += map(memo.known.__getitem__, found)
            counts += found.values()
            sizes.append(found.total())
            ends.append(len(terms))
        rows = pa.StructArray.from_arrays([pa.array(terms, pa.int64()), pa.array(counts, pa.int32())], names=["term", "tf"])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)],
                                          names=["n_words", "terms"])

    return (df.select(F.col(key), F.xxhash64(text).alias("_text"), count(F.col(text)).alias("_c"))
            .select(key, "_text", F.col("_c.n_words").alias("n_words"), F.col("_c.terms").alias("_terms")))


def search(df: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           query_terms: int | None = None) -> DataFrame:
    """The k documents that best match each query: query_id, rank, key, score.

    queries has the same key and text columns.  A query asks for every
    distinct term of its text; with query_terms, only for so many with the
    highest count times inverse document frequency, ties by term hash.  Equal
    scores rank by key.  Rows with a null key count in the statistics, but
    neither ask nor match; equal rows match once; queries without words have
    no result.
    """
    docs = saved(counted_terms(df, key, text), "documents")
    n, words = docs.agg(F.count(F.lit(1)), F.sum("n_words")).first()
    mean = max((words or 0) / max(n, 1), 1.0)
    frequency = docs.select(F.explode("_terms.term").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))

    asked = (counted_terms(queries.filter(F.col(key).isNotNull()).dropDuplicates([key]), key, text)
             .select(key, F.inline("_terms")).join(frequency, "term").withColumn("idf", idf))
    if query_terms is not None:
        telling = Window.partitionBy(key).orderBy(F.desc(F.col("tf") * F.col("idf")), "term")
        asked = asked.withColumn("_n", F.row_number().over(telling)).filter(F.col("_n") <= query_terms)
    asked = saved(asked.groupBy(key).agg(F.collect_list(F.struct("term", "idf")).alias("_asked")), "queries")
    passes = max(1, -(-(asked.agg(F.sum(F.size("_asked"))).first()[0] or 0) // QUERY_TERMS))

    kind, most = df.schema[key].dataType.simpleString(), SHARD_TERMS
    tasks = 2 * df.sparkSession.sparkContext.defaultParallelism

    def answered(part: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(Queries.of(part.toArrow(), key))

        def best_of(rows: pa.Table, queries: Queries, least: np.ndarray) -> pa.Table | None:
            """Each query's k best rows of a shard, which is given up on return."""
            rows = _without_repeats(rows.sort_by([(key, "ascending"), ("_text", "ascending")]), [key, "_text"]).combine_chunks()
            terms = rows["_terms"].combine_chunks()
            if not len(terms.flatten()) or not len(least):
                return None
            texts = rows["_text"].to_numpy()
            shard = Shard(texts, rows["n_words"].to_numpy(), terms.value_lengths().to_numpy(),
                          terms.flatten().field("term").to_numpy(), terms.flatten().field("tf").to_numpy(), mean, queries)
            best = [(i, doc, score) for i, own in shard.best(least, k) for doc, score in own]
            if not best:
                return None
            asking, docs, scores = map(np.array, zip(*best))
            return pa.table({"query": asking, key: rows[key].take(pa.array(docs)), "_text": texts[docs], "score": scores})

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, found = shared.value, None
            least = np.zeros(len(queries.keys))
            for rows in _shards(batches, most):
                new = best_of(rows, queries, least)
                if new is None:
                    continue
                found = pa.concat_tables([found, new]) if found else new
                found = _without_repeats(found.sort_by([("query", "ascending"), ("score", "descending"), (key, "ascending"), ("_text", "ascending")]),
                                         ["query", key, "_text"])
                asking = found["query"].to_numpy()
                rank = np.arange(len(asking)) - np.searchsorted(asking, asking)
                last = rank == k - 1
                least[asking[last]] = found["score"].to_numpy()[last]
                found = found.filter(pa.array(rank < k))
            if found:
                yield from found.select([key, "_text", "score"]).add_column(
                    0, "query_id", queries.keys.take(found["query"].combine_chunks())).combine_chunks().to_batches()

        # A task returns k documents a query, so their number is set by the cores, not by the documents.
        return docs.filter(F.col(key).isNotNull()).select(key, "_text", "n_words", "_terms").coalesce(tasks).mapInArrow(
            answer, f"query_id {kind}, `{key}` {kind}, _text long, score double")

    turn = F.pmod(F.xxhash64(key), F.lit(passes))
    found = reduce(DataFrame.unionByName, [answered(asked.filter(turn == p)) for p in range(passes)])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    # Equal rows may lie in different tasks.
    return (found.repartition("query_id").dropDuplicates(["query_id", key, "_text"])
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
