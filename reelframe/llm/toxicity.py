"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight per term, the model learns a weight for every pair of terms
from short factor vectors, so that two harmless words can count together.
"""

from __future__ import annotations

import re
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.byte_bpe import struct_array
from reelframe.llm.tokens import Recent, kept

FEATURES = 1 << 18
FACTORS = 4
STEMS = (4, 5)             # lengths of the word beginnings that are terms too
TRAINING_ROWS = 20_000     # labelled rows that the model is fitted on, about
THRESHOLD = 0.3
MEMO = 12 << 20            # bytes of hashed words that a worker keeps
_WORD = re.compile(r"\w+")


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of keys that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


class Terms:
    """Distinct hashed terms of texts: words, and the beginnings of words, by
    which inflected and compound forms share what is learnt."""

    def __init__(self):
        self.memo = Recent(MEMO)

    def of(self, text: str | None) -> np.ndarray:
        words = set(_WORD.findall((text or "").lower()))
        new = self.memo.lacking(words)
        self.memo.learn(new, [array("i", [zlib.crc32(t.encode()) % FEATURES for t in
                                          (w, *(f"{n}:{w[:n]}" for n in STEMS))]).tobytes() for w in new])
        return np.unique(np.frombuffer(b"".join(map(self.memo.known.__getitem__, words)), np.int32))


@dataclass
class FactorizationMachine:
    """logit = bias + sum of weights + sum over pairs of factor products,
    the latter divided by the number of terms."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Of texts whose terms lie end to end; no text may be without terms."""
        sizes = np.diff(starts, append=len(terms))
        own = self.factors[terms]
        sums = np.add.reduceat(own, starts)
        squares = np.add.reduceat((own * own).sum(1), starts)
        return (self.bias + np.add.reduceat(self.weights[terms], starts)
                + ((sums * sums).sum(1) - squares) / (2 * sizes))

    def score(self, terms: np.ndarray) -> float:
        logit = self.logits(terms, np.zeros(1, np.int64))[0] if len(terms) else self.bias
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def learn(texts: list[np.ndarray], labels: np.ndarray, passes: int = 4, batch: int = 32,
          rate: float = 0.1, decay: float = 1e-4, seed: int = 11) -> FactorizationMachine:
    """Fit by stochastic gradient descent with a rate per term (AdaGrad)."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32),
                                 random.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    seen, seen_factors = np.full(FEATURES, 1e-2, np.float32), np.full(FEATURES, 1.0, np.float32)
    full = np.flatnonzero([len(t) > 0 for t in texts])
    for _ in range(passes):
        for rows in np.array_split(random.permutation(full), max(1, len(full) // batch)):
            if not len(rows):
                continue
            sizes = np.array([len(texts[i]) for i in rows])
            starts = np.cumsum(sizes) - sizes
            terms = np.concatenate([texts[i] for i in rows])
            error = (1 / (1 + np.exp(-np.clip(model.logits(terms, starts), -30, 30))) - labels[rows]).astype(np.float32)
            slope = np.repeat(error, sizes)
            own = model.factors[terms]
            sums = np.repeat(np.add.reduceat(own, starts), sizes, axis=0)
            bend = (slope / np.repeat(sizes, sizes))[:, None] * (sums - own)
            np.add.at(seen, terms, slope * slope)
            np.add.at(seen_factors, terms, (bend * bend).sum(1))
            np.subtract.at(model.weights, terms, rate * (slope / np.sqrt(seen[terms]) + decay * model.weights[terms]))
            np.subtract.at(model.factors, terms, rate * bend / np.sqrt(seen_factors[terms])[:, None])
            model.bias -= 0.01 * float(error.mean())
    return model


def fit(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic", rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on labelled rows outside the held-out quarter.

    About `rows` of them are used, chosen by a hash of the key, so that what
    the driver fits is bounded; fewer labelled rows are used whole.  Null
    keys and labels don't count, and a key labelled twice has the higher
    label.  Without labelled rows every text scores the same.
    """
    known = (labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1) & ~held_out(key))
             .groupBy(key).agg(F.max(label).alias("_label")))
    # The share of all hashes that is used, from -2 ** 63 on.
    last = min(rows * 2 ** 64 // max(known.count(), 1), 2 ** 64 - 1) - 2 ** 63
    chosen = known.filter(F.xxhash64(key) <= last)

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        own = kept(Terms)
        return pa.array([own.of(t.as_py()) for t in texts], pa.list_(pa.int32()))

    # The chosen labels are bounded by `rows`, so each task can hold them.
    training = (df.select(key, text).join(F.broadcast(chosen), key)
                .select(key, "_label", hashed(F.col(text)).alias("_terms")).toArrow().sort_by(key))
    return learn([t.values.to_numpy() for t in training["_terms"]],
                 training["_label"].to_numpy().astype(np.float32))


def unused(columns: list[str]) -> str:
    """A column name that none of these has."""
    return max([*columns, "s"], key=len) + "_"


def score(df: DataFrame, model: FactorizationMachine, text: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from the threshold on) to all rows.

    A null text is scored as an empty one.  Columns of those names are
    replaced, all others stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, predicted int")
    def scores(texts: pa.Array) -> pa.Array:
        own = kept(Terms)
        values = [shared.value.score(own.of(t.as_py())) for t in texts]
        return struct_array([(v, int(v >= threshold)) for v in values],
                            [("score", pa.float64()), ("predicted", pa.int32())])

    columns = [c for c in df.columns if c not in ("score", "predicted")]
    own = unused(columns)
    return df.select(*columns, scores(F.col(text)).alias(own)).select(*columns, f"{own}.*")
