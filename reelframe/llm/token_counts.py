"""Count tokens per text, merging only what isn't one token by itself."""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelframe.llm.byte_bpe import struct_array
from reelframe.llm.tokens import Encoder, Memo, pieces, tokenizer_settings, vocabulary_bytes


def whole_tokens(settings: str) -> list[str]:
    """Vocabulary strings that the tokenizer encodes alone as one token.

    Having an id doesn't prove it: a string may be cut by the split pattern
    or never be reached by merges.  So each one is encoded once, here.
    """
    tokenizer = Tokenizer.from_str(settings)
    texts = []
    for data in vocabulary_bytes(tokenizer).values():
        try:
            texts.append(data.decode())
        except UnicodeDecodeError:  # part of a character is never a whole text
            continue
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded) if len(e.ids) == 1]


class Counter(Encoder):
    """Token counts of whole texts, beginning with the proven strings."""

    def __init__(self, settings: str, proven: tuple[str, ...]):
        super().__init__(settings)
        self.memo = Memo({"": 0, **dict.fromkeys(proven, 1)})

    def count(self, text: str) -> int:
        if self.whole(text):
            return len(self.merge([text])[0])
        found = pieces(text)
        memo = self.memo
        rest = [p for p in set(found) if p not in memo]
        if rest:
            memo.learn(rest, map(len, self.merge(rest)))
        n = sum(map(memo.__getitem__, found))
        memo.trim()
        return n


@functools.lru_cache(maxsize=2)
def counter(settings: str, proven: tuple[str, ...]) -> Counter:
    return Counter(settings, proven)


def count_tokens(df: DataFrame, vocabulary: str, limit: int = 1024, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row: key, n_bytes, n_tokens and over_limit (n_tokens > limit).

    The counts are those of the tokenizers library without begin or end
    tokens; special strings inside a text count as it counts them by default.
    A null text counts as empty: 0 bytes, 0 tokens.
    """
    settings = tokenizer_settings(vocabulary)
    shared = df.sparkSession.sparkContext.broadcast((settings, tuple(whole_tokens(settings))))

    @F.arrow_udf("n_bytes long, n_tokens long")
    def counts(texts: pa.Array) -> pa.Array:
        own = counter(*shared.value)
        rows = []
        for value in texts:
            t = value.as_py() or ""
            rows.append((len(t.encode()), own.count(t)))
        return struct_array(rows, [("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    return (df.select(F.col(key), counts(F.col(text)).alias("_r")).select(key, "_r.*")
            .withColumn("over_limit", F.col("n_tokens") > limit))
