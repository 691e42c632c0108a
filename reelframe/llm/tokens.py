"""Byte-level BPE vocabularies and a memoised encoder for whole texts.

The tokenizers library does every merge.  A text is first cut before spaces
that always begin a pre-token, so each distinct piece is merged once per
worker and then looked up.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import sys
from array import array
from collections.abc import Callable

import tiktoken
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

# Split pattern of the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters with the Unicode White_Space property, which `\s` means there.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
_SPACE_RUN = re.compile(f" [{WHITE_SPACE}]")
_PIECE = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write per byte:
    visible Latin-1 bytes stand for themselves, the others follow from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def vocabulary_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    table = {c: b for b, c in enumerate(byte_characters())}
    special = {i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}
    return {i: t.encode() if i in special else bytes(table[c] for c in t)
            for t, i in tokenizer.get_vocab().items()}


def tokenizer_from_ranks(path: str) -> str:
    """Settings of a tokenizer that encodes as a rank file says.

    A rank file merges any two neighbours whose joined bytes have a rank,
    lowest rank first; so every split of a token into two tokens is a merge.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    table = byte_characters()
    written = {token: "".join(table[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:i], token[i:]) for i in range(1, len(token))
                  if token[:i] in ranks and token[i:] in ranks]
        halves.sort(key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
        merges += [(written[left], written[right]) for left, right in halves]
    tokenizer = Tokenizer(models.BPE(
        vocab={written[token]: rank for token, rank in ranks.items()},
        merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def tokenizer_settings(path: str) -> str:
    """Settings of the tokenizer in a .json or a .tiktoken file."""
    if path.endswith(".tiktoken"):
        return tokenizer_from_ranks(path)
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in folder, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Cut text where the split pattern always begins a new pre-token.

    That is before a space after anything but white space, and before the
    last space of a run.  Encoding the pieces one by one gives the text's ids.
    """
    if "\0" in text or _SPACE_RUN.search(text):
        return _PIECE.findall(text)
    return text.replace(" ", "\0 ").split("\0")


class Memo(dict):
    """Results per piece, emptied back to its seed when it holds too much."""

    LIMIT = 80_000_000  # characters, each entry counted as 120 more

    def __init__(self, seed: dict | None = None):
        super().__init__(seed or {})
        self.seed, self.held = seed or {}, 0

    def learn(self, wanted: list[str], results) -> None:
        self.update(zip(wanted, results))
        self.held += sum(map(len, wanted)) + 120 * len(wanted)

    def trim(self) -> None:
        if self.held > self.LIMIT:
            self.clear()
            self.update(self.seed)
            self.held = 0


class Recent:
    """Results per piece, in little memory: when half the limit is reached, what
    wasn't asked for since the last such time is forgotten."""

    def __init__(self, limit: int):
        self.limit, self.held, self.known, self.older = limit, 0, {}, {}

    def lacking(self, wanted: set[str]) -> list[str]:
        """Those pieces whose results have to be found and then given to learn()."""
        if self.held > self.limit // 2:
            self.older, self.known, self.held = self.known, {}, 0
        new = wanted.difference(self.known)
        again = [p for p in new if p in self.older]
        self.learn(again, [self.older[p] for p in again])
        return list(new.difference(again))

    def learn(self, pieces: list[str], results: list) -> None:
        self.known.update(zip(pieces, results))
        # A string, its result and their place in the dictionary.
        self.held += sum(map(len, pieces)) + 250 * len(pieces)


class Encoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids."""

    def __init__(self, settings: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(settings)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo = Memo({"": b""})

    def merge(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def whole(self, text: str) -> bool:
        """True where a special string in the text changes how its
        neighbours are cut, so the library has to see the text as one."""
        return any(s in text for s in self.special)

    def encode(self, text: str) -> bytes:
        if self.whole(text):
            return _packed(self.merge([text])[0])
        found = pieces(text)
        memo = self.memo
        new = [p for p in set(found) if p not in memo]
        if new:
            memo.learn(new, map(_packed, self.merge(new)))
        ids = b"".join(map(memo.__getitem__, found))
        memo.trim()
        return ids


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


@functools.lru_cache(maxsize=2)
def encoder(settings: str) -> Encoder:
    """The worker's encoder for these settings, built once."""
    return Encoder(settings)


class RankEncoder:
    """Encodes whole texts with the rank library, several times as fast.

    It joins the neighbours whose joined bytes have the least id, where the
    settings list merges in order.  That is the same if merges make tokens in
    the order of their ids, which suits() tells.  Its splitter stops at about a
    million white-space characters in a row; texts with such runs are left to
    the other library.
    """

    RUN = re.compile(f"[{WHITE_SPACE}]{{{1 << 18}}}")

    def __init__(self, settings: str):
        self.settings, tokenizer = settings, Tokenizer.from_str(settings)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        own = vocabulary_bytes(tokenizer).items()
        self.special = list(special)
        self.encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens=special,
                                          mergeable_ranks={b: i for i, b in own if i not in special.values()})

    @staticmethod
    def suits(settings: str) -> bool:
        read = json.loads(settings)
        model, cut = read["model"], read["pre_tokenizer"] or {}
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
        return (model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                and not cut["add_prefix_space"] and not read["normalizer"] and made == sorted(made)
                and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in read["added_tokens"]))

    def encode(self, text: str) -> bytes:
        if len(text) > 1 << 18 and self.RUN.search(text):
            return _packed(Tokenizer.from_str(self.settings).encode(text, add_special_tokens=False).ids)
        if any(s in text for s in self.special):
            return _packed(self.encoding.encode(text, allowed_special="all"))
        return _packed(self.encoding.encode_ordinary(text))


@functools.lru_cache(maxsize=1)
def kept(make: Callable, *args):
    """What make(*args) returns, kept by this worker for its next batches.  Only
    the latest is, so that operators that run after each other don't add up."""
    return make(*args)


def fast_encoder(settings: str) -> RankEncoder | Encoder:
    """The fastest encoder for these settings."""
    return RankEncoder(settings) if RankEncoder.suits(settings) else Encoder(settings)
