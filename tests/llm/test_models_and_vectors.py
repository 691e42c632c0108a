"""Piece encoding, phrase mining and clustering against libraries and brute force.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelframe.llm import centroids, phrases, piece_bpe
from reelframe.llm.tokens import vocabulary_path
from tests.conftest import data_dir

MODEL = vocabulary_path("piece_bpe_32k.model")
PARTS = ["▁", " ", "   ", "\n", "\t", "\0", "a", "e", "th", "the", "in", ",", ".", "**", "²", "½", "é", "𝄞", "梦", "한", "ﬁ", "12", "{", "\\", "при"]


def sorted_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def test_pieces_equal_the_library(spark):
    library, chosen = SentencePieceProcessor(model_file=MODEL), random.Random(2)
    texts = ["".join(chosen.choices(PARTS, k=chosen.randrange(25))) for _ in range(4000)]
    texts += [" " * 3001 + "the", "a" * 20_000, "the" * 5000, None, ""]
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string, exact string")
    for r in piece_bpe.decode(piece_bpe.encode(df, MODEL), MODEL, text="back").collect():
        assert r.ids == (None if texts[r.doc_id] is None else library.encode(texts[r.doc_id]))
        assert r.back == (None if texts[r.doc_id] is None else library.decode(r.ids))
    digests = {r.doc_id: r for r in piece_bpe.round_trip(df, MODEL).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "")
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_bpe.round_trip(df.limit(0), MODEL).count() == 0


def test_pieces_decode_any_ids():
    """Ids in any order, as a model may write them, with bytes that are no text."""
    with open(MODEL, "rb") as file:
        own = piece_bpe.PieceVocabulary(file.read())
    library, chosen = SentencePieceProcessor(model_file=MODEL), random.Random(3)
    for _ in range(3000):
        ids = [chosen.randrange(3, chosen.choice([259, 32_000])) for _ in range(chosen.randrange(8))]
        assert own.decode(ids) == library.decode(ids)


def test_phrase_index_counts_every_phrase():
    """Extending to the left and to the right finds the same phrases."""
    words = np.random.default_rng(1).integers(0, 6, 3000)
    words[-1] = 0
    index = phrases.PhraseIndex(words, 4)
    for sides in ([True, True, True], [False, False, False], [True, False, True], [False, True, False]):
        found = index.single
        for length, left in enumerate(sides, 2):
            found = index.extended(found, left)
            runs = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
            assert dict(zip(map(tuple, found.words), found.n)) == Counter(r for r in runs if 0 not in r)


def test_long_texts_are_indexed_in_stretches():
    """Each word comes once, and a stretch ends with the piece that fills it."""
    words = np.array([1, 2, 0, 3, 4, 5, 6, 7, 8, 0, 9, 0, 0, 1, 2])
    parts = list(phrases.stretches(words, 3))
    assert np.array_equal(np.concatenate(parts), words)
    assert [len(part) for part in parts] == [3, 7, 3, 2]
    assert not list(phrases.stretches(words[:0], 3))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_equal_sql(spark, folder, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 20_000)
    path = f"{data_dir(folder)}/documents.parquet"
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
        expected = connection.execute(phrases.COLLOCATIONS_SQL).fetchall()
    assert sorted_rows(phrases.collocations(spark.read.parquet(path)).collect()) == sorted_rows(expected)


def test_collocations_of_odd_texts(spark):
    """Overlaps count, pieces end phrases, and covered phrases go."""
    texts = [("x x x x", "a")] * 5 + [("New York City", None)] * 10 + [("new york. a b", "und"), ("", "a"), (None, None), (" \t,;", "b")]
    df = spark.createDataFrame([(t, name, "clash", 1) for t, name in texts], "text string, lang string, word string, shard int")
    rows = {(r.lang, r.phrase): r for r in phrases.collocations(df).collect()}
    # "x x" occurs 15 times and "x x x" 10 times, which covers it.
    assert set(rows) == {("a", "x x x"), ("und", "new york city")}
    assert tuple(rows["a", "x x x"]) == ("a", 1, "x x x", 10, 20, 15, 20, 10 * 10 * 1_000_000 // (20 * 15))
    assert rows["und", "new york city"].n == 33 and phrases.collocations(df.limit(0)).count() == 0


def test_hilbert_keys_go_by_single_steps():
    for size, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), -1).reshape(-1, size)
        keys = [k.tobytes() for k in centroids.hilbert_keys(cells, bits)]
        path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (abs(np.diff(path, axis=0)).sum(1) == 1).all()


def clustered(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    """The definition, with all distances in whole numbers."""
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([v for _, v in kept], np.int64)
    first = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))[:k]
    middle = vectors[first].copy()

    def nearest():
        distances = ((vectors[:, None] - middle[None]) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        own, _ = nearest()
        for c in set(own.tolist()):
            middle[c] = [int(x) // int((own == c).sum()) for x in vectors[own == c].sum(0)]
    own, distances = nearest()
    return [(key, int(c), int(d), int(distances[own == c].sum()), int(distances.sum()),
             hashlib.sha256(",".join(map(str, middle[c].tolist())).encode()).hexdigest())
            for (key, _), c, d in zip(kept, own, distances)]


def test_clusters_equal_brute_force(spark):
    random_ = np.random.default_rng(5)
    around = random_.normal(0, 3, (9, 6))
    rows = [(i, (around[i % 9] + random_.normal(0, 0.3, 6)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(700)]  # one very common vector
    rows += [(3000, [1.0] * 5), (3001, None), (3002, [None] + [1.0] * 5), (3003, [float("nan")] * 6), (3004, [float("inf")] * 6),
             (3005, [90_000.0] * 6), (3006, [-0.001] * 6), (3007, []), rows[3]]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, cluster string")
    for k, rounds in ((8, 3), (30, 1)):
        assert sorted_rows(centroids.cluster(df, k=k, rounds=rounds, size=6).collect()) == sorted_rows(clustered(rows, k, rounds, 6))
    few = df.filter(F.col("vec_id") < 3)
    assert sorted_rows(centroids.cluster(few, size=6).collect()) == sorted_rows(clustered(rows[:3], 16, 3, 6))
    assert centroids.cluster(df.limit(0), size=6).count() == 0


def test_boxes_rule_out_far_centroids():
    centres = np.array([[0, 0], [100, 0], [0, 100], [3, 3]])
    assert centroids.candidates(np.array([0, 0]), np.array([4, 4]), centres).tolist() == [0, 3]
