"""Encode texts as SentencePiece BPE models do, and decode them.

Such a model merges the best-scored neighbours of a text until none are left.
The same tokens are found without that: a sequence of tokens is the right one
exactly if each token, and each two neighbours, would be merged to themselves.
So the text is walked from the left with the longest token that fits its
predecessor; where none fits, the walk goes back by one token, and never
comes again to a position from which it had to go back.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import re
from array import array
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelframe.llm.byte_bpe import struct_array
from reelframe.llm.tokens import Memo

SPACE = "▁"  # stands for a space in tokens
PAIRS = 300_000  # verdicts on neighbours that a worker keeps, about 30 MB


def families(tokens: list[str]) -> list[str]:
    """Characters that tokens join, directly or through others, as one string each.

    No token reaches from one family into another, so texts can be cut
    between them.  The sign for a space counts with what follows it.
    """
    parent: dict[str, str] = {}

    def root(c: str) -> str:
        while parent.setdefault(c, c) != c:
            parent[c] = c = parent[parent[c]]
        return c

    for token in tokens:
        own = token.lstrip(SPACE)
        for a, b in zip(own, own[1:]):
            parent[root(a)] = root(b)
    joined = defaultdict(str)
    for c in sorted(parent):
        joined[root(c)] += c
    return list(joined.values())


class Pieces(Memo):
    """The ids of pieces as packed integers, found when first asked for."""

    def __init__(self, split: Callable[[str], list[int]]):
        super().__init__()
        self.split = split

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self.split(piece)).tobytes()
        self.held += len(piece) + 120
        return ids


class PieceVocabulary:
    """The tokens of a BPE model with byte fallback, and how texts fall into them."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        if processor.normalize(" \ufb01  a ") != "▁▁\ufb01▁▁a▁":
            raise ValueError("only models that take texts as they are, after one added space, are supported")
        size = processor.get_piece_size()
        self.bytes = [0] * 256
        self.texts: list[str | None] = [None] * size
        self.scores: dict[str, float] = {}
        ids = {}
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.texts[i], ids[piece], self.scores[piece] = piece, i, processor.get_score(i)
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("tokens that go on after a space aren't supported")
        self.decimals = list(map(str, range(size)))
        self.data = [(t or "").replace(SPACE, " ").encode() for t in self.texts]
        self.data[processor.unk_id()] = " \u2047 ".encode()
        for byte, i in enumerate(self.bytes):
            self.data[i] = bytes([byte])
        self.memo = Pieces(self.split)
        # Some tokens are never reached by merges; they are no candidates.
        own = {piece: i for piece, i in ids.items() if self.merged(piece) == [piece]}
        self.longest = ahocorasick.Automaton()
        for piece, i in own.items():
            self.longest.add_word(piece, i)
        self.longest.make_automaton()
        self.lengths = [len(t or "") for t in self.texts]
        self.shorter = [-1] * size
        for piece, i in own.items():
            self.shorter[i] = next((own[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in own), -1)
        self.fits: dict[int, bool] = {}
        groups = "|".join(f"[{re.escape(f)}]+" for f in families(list(ids)))
        self.cut = re.compile(f"{SPACE}*(?:{groups}|[^{SPACE}])|{SPACE}+", re.DOTALL).findall

    def merged(self, text: str) -> list[str]:
        """A short text after all merges, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """True if merging the texts of two tokens together gives these two again."""
        known = self.fits.get(left << 32 | right)
        if known is None:
            if len(self.fits) >= PAIRS:
                self.fits.clear()
            texts = [self.texts[left], self.texts[right]]
            known = self.fits[left << 32 | right] = self.merged("".join(texts)) == texts
        return known

    def walk(self, text: str) -> list[int]:
        """The tokens of a text whose characters all are in the vocabulary."""
        found, at, end = [], 0, len(text)
        failed = bytearray(end + 1)
        longest, lengths, shorter = self.longest.iter_long, self.lengths, self.shorter
        token = next(longest(text))[1]
        while True:
            while token >= 0 and (failed[at + lengths[token]] or found and not self.compatible(found[-1], token)):
                token = shorter[token]
            if token < 0:
                failed[at] = 1
                token = found.pop()
                at -= lengths[token]
                token = shorter[token]
                continue
            found.append(token)
            at += lengths[token]
            if at == end:
                return found
            token = next(longest(text, at))[1]

    def split(self, piece: str) -> list[int]:
        """The tokens of one piece that cut() found."""
        if piece[-1] in self.scores:
            return self.walk(piece)
        # A character outside the vocabulary is written as its bytes.
        head = self.walk(piece[:-1]) if len(piece) > 1 else []
        return head + [self.bytes[b] for b in piece[-1].encode()]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin or end ids."""
        if not text:
            return []
        ids = array("i", b"".join(map(self.memo.__getitem__, self.cut(SPACE + text.replace(" ", SPACE)))))
        self.memo.trim()
        return ids.tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding added.  Bytes that
        are no UTF-8 become U+FFFD one by one; begin and end ids have no text."""
        data = b"".join(map(self.data.__getitem__, ids))
        first = next((i for i in ids if self.data[i]), 0)
        return data[(self.texts[first] or "").startswith(SPACE):].decode("utf-8", "each_byte")


codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


@functools.lru_cache(maxsize=1)
def vocabulary_of(model: bytes) -> PieceVocabulary:
    """The worker's vocabulary for this model, built once."""
    return PieceVocabulary(model)


def _shared(df: DataFrame, model: str) -> Broadcast:
    with open(model, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of a text column by the model file `model`.

    A null text has null ids, an empty text none.  Rows and all other columns
    stay; a column named like the new one is replaced.
    """
    shared = _shared(df, model)

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        own = vocabulary_of(shared.value)
        return pa.array([None if t.as_py() is None else own.encode(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return df.withColumn(ids, to_ids(F.col(text)))


def decode(df: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that an id column stands for; null ids give null."""
    shared = _shared(df, model)

    @F.arrow_udf("string")
    def to_text(found: pa.Array) -> pa.Array:
        own = vocabulary_of(shared.value)
        return pa.array([None if i.as_py() is None else own.decode(i.as_py()) for i in found], pa.string())

    return df.withColumn(text, to_text(F.col(ids)))


def round_trip(df: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, decode its ids again, and return both digests.

    Columns: key, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 and exact (the decoded text is the text).  A null text
    counts as empty.  One row per input row, repeated keys included; ids and
    texts stay in the task that makes them.
    """
    shared = _shared(df, model)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean")
    def digests(texts: pa.Array) -> pa.Array:
        own = vocabulary_of(shared.value)
        rows = []
        for value in texts:
            t = value.as_py() or ""
            ids = own.encode(t)
            back = own.decode(ids)
            rows.append((len(ids), hashlib.sha256(",".join(map(own.decimals.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(back.encode()).hexdigest(), back == t))
        return struct_array(rows, [("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                   ("decoded_sha256", pa.string()), ("exact", pa.bool_())])

    return df.select(F.col(key), digests(F.col(text)).alias("_r")).select(key, "_r.*")
