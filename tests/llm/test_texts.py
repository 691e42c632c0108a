"""The text operators against brute force, round trips and odd rows.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelframe.llm import (
    byte_bpe, near_duplicates, packing, page_text, preferences, repeated_passages, search,
    token_counts, toxicity)
from reelframe.llm.tokens import RankEncoder, Recent, fast_encoder, tokenizer_settings, vocabulary_path

RANKS, VOCABULARY = vocabulary_path("byte_bpe_multi_50k.tiktoken"), vocabulary_path("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, _text string, ids string"
ODD = ["", None, " ", "a  b \n c", "naïve 日本語 🙂", "x" * 5000, "1 22 333'll <|endoftext|>  end", "\0\t\x85 ", "same", "same"]


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a null key, a repeated row, and columns that clash with new ones."""
    rows = [(i, t, "clash", "clash") for i, t in enumerate(ODD)] + [(None, "no key", "", ""), (8, "same", "clash", "clash")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_round_trip_and_spans(odd, empty):
    rows = byte_bpe.round_trip(odd, RANKS).collect()
    assert len(rows) == len(ODD) + 2 and all(r.exact for r in rows)
    coded = byte_bpe.decode(byte_bpe.encode(odd, RANKS, spans="spans"), RANKS, text="back").collect()
    for r in coded:
        assert r.back == r.text
        if r.text:
            assert r.spans[0].start == 0 and r.spans[-1].end == len(r.text) and len(r.spans) == len(r.ids)
    assert byte_bpe.round_trip(empty, RANKS).count() == 0


def test_bpe_ids_equal_those_of_the_rank_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    import base64
    from reelframe.llm.tokens import SPLIT_PATTERN
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(1)
    texts = ["".join(chosen.choices(["a", " ", "  ", "\n", "é", "日", "'s", "12", "-", "\t", " the"], k=30)) for _ in range(300)]
    got = byte_bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string"), RANKS).collect()
    assert all(r.ids == library.encode_ordinary(r.text) for r in got)


def test_token_counts_equal_the_library(odd, empty):
    library = Tokenizer.from_file(VOCABULARY)
    joined = odd.groupBy("text").count()
    for r in token_counts.count_tokens(joined, VOCABULARY, limit=3, key="text").collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 3, len((r.text or "").encode()))
    assert token_counts.count_tokens(empty, VOCABULARY).count() == 0


def test_packing_places_every_id_once(odd, empty):
    pieces = packing.cut_documents(odd, VOCABULARY, capacity=64, keep_ids=True)
    packed = packing.pack(pieces, capacity=64, group_pieces=4).collect()
    assert sum(r.length for r in packed) == pieces.agg(F.sum("length")).first()[0]
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    whole = packing.sequences(packing.pack(pieces, capacity=64), 64).collect()
    assert all(len(r.ids) == 64 for r in whole)
    assert packing.pack(packing.cut_documents(empty, VOCABULARY)).count() == 0


def test_repeats_equal_brute_force(spark, odd, empty):
    shared, other = words(100, 60), words(101, 45)
    texts = [words(1, 50) + shared + words(2, 20), shared[7:] + words(3, 9), words(4, 9) + shared[:230], other, "é" + other,
             "ab" * 300, words(5, 300), "", None, other[:199], words(5, 150) + "X" + words(6, 80)]
    rows = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + 200] for d in data for p in range(len(d) - 199))
    for r in rows:
        d = data[r.doc_id]
        gone = {i for p in range(len(d) - 199) if seen[d[p:p + 200]] > 1 for i in range(p, p + 200)}
        assert (r.n_removed, bytes(r.kept)) == (len(gone), bytes(b for i, b in enumerate(d) if i not in gone)), r.doc_id
        assert r.n_spans == len([i for i in gone if i - 1 not in gone])
    assert repeated_passages.remove_repeats(odd).count() == len(ODD) + 2
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    texts = []
    for family in range(12):
        base = words(family, 60 + 5 * family).split()
        for copy in range(4):
            changed = list(base)
            for i in random.Random(copy).sample(range(len(base)), copy):
                changed[i] = "changed"
            texts.append(" ".join(changed))
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))
    found = near_duplicates.near_duplicates(odd).filter("doc_id IS NOT NULL").collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(ODD) + 1 and classes[1] == 0 and classes[9] == 8
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_blocks_do_not_hide_near_duplicates():
    """Pairs at a similarity of 0.85; one text repeats a fifth of its shingles a hundred times."""
    random_ = np.random.default_rng(1)
    values = []
    for _ in range(100):
        shingles = random_.integers(0, 2 ** 63, 200).astype(np.uint64)
        values += [(shingles, np.repeat([100, 1], [40, 160])), (shingles[:170], np.ones(170, np.int64))]
    found = near_duplicates.bands(values)
    assert all((a == b).any() for a, b in zip(found[::2], found[1::2]))


def test_one_document_of_each_group_stays(spark):
    """Missing and repeated ids don't make documents duplicates; repeated rows are."""
    texts = [words(i, 60) for i in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[4]), (6, texts[4]),
            (7, texts[4] + " more"), (None, texts[5]), (9, texts[5]), (8, texts[5]), (10, texts[6]), (11, None), (12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    expected = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[4]), (8, texts[5]), (10, texts[6]), (11, None)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))


def test_pipeline_runs_from_documents_to_sequences(spark, scratch):
    """Documents with clashing columns, made up so that each stage has to act."""
    passage = words(500, 60)
    texts = [words(i, 40) + (" vilest wretch" if i % 5 == 0 else "") for i in range(600)]
    texts += [texts[1], texts[2] + " end", words(601, 80) + " " + passage, words(602, 80) + " " + passage, None, ""]
    rows = [(i, t, "en", len(t or ""), 1.0, 2, "x", "y", 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, score double, predicted int, _text string, _row string, _id int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        ids = {r.doc_id: r for r in docs.collect()}
        if name == "toxicity":
            assert sum(i % 5 == 0 for i in ids if i < 600) < 6 and sum(i % 5 > 0 for i in ids if i < 600) > 470
        if name == "near_duplicates":
            assert not {600, 601} & set(ids) and {1, 2, 602, 603, 604} <= set(ids) and 605 not in ids
    assert passage not in ids[602].text and ids[602].n_chars == len(ids[602].text) and ids[602]._row == "y"
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(ids)


def test_blocks_connect_all_similar_texts(spark, monkeypatch):
    """Copies of one text, edited in different places, in blocks of two texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2)
    random_ = random.Random(1)
    base = list(range(100))
    texts = {i: sorted({*base[random_.randrange(12):], *random_.sample(range(100, 1000), random_.randrange(12))}) for i in range(20)}
    sets = spark.createDataFrame(list(texts.items()), "_text long, shingles array<long>")
    buckets = spark.createDataFrame([(band, i) for band in (1, 2) for i in texts if band == 1 or i % 3], "band long, _text long")
    none = spark.createDataFrame([], "node long, label long")
    found = near_duplicates._compared_in_blocks(buckets, sets, none, 0.85).collect()

    def groups(links):
        own = {i: i for i in texts}
        for a, b in links:
            low, high = sorted((own[a], own[b]))
            own = {i: low if g == high else g for i, g in own.items()}
        return own

    def alike(a, b):
        return len({*texts[a]} & {*texts[b]}) / len({*texts[a]} | {*texts[b]})

    assert all(alike(r.a, r.b) >= 0.85 for r in found)
    expected = groups((a, b) for a in texts for b in texts if a < b and alike(a, b) >= 0.85)
    assert groups((r.a, r.b) for r in found) == expected and len(set(expected.values())) > 1


def test_toxicity_learns_from_labels(spark, empty):
    texts = [words(i, 40) + (" vilest wretch" if i % 5 == 0 else "") for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).withColumn("held_out", toxicity.held_out()).collect()
    unseen = [r for r in scored if r.held_out]
    assert len(scored) == 601 and len(unseen) > 100
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in unseen) > 0.95 * len(unseen)
    assert toxicity.score(empty, toxicity.fit(empty, labels)).count() == 0
    assert toxicity.score(docs.withColumn("_s", F.lit("clash")), toxicity.fit(docs, labels)).filter("_s = 'clash'").count() == 601


def test_pairs_of_terms_count_as_by_definition():
    random_ = np.random.default_rng(3)
    model = toxicity.FactorizationMachine(0.3, random_.normal(size=toxicity.FEATURES), random_.normal(size=(toxicity.FEATURES, 4)))
    terms = np.array([3, 17, 400, 9000])
    pairs = sum(model.factors[a] @ model.factors[b] for i, a in enumerate(terms) for b in terms[:i])
    assert model.logits(terms, np.zeros(1, int))[0] == pytest.approx(0.3 + model.weights[terms].sum() + pairs / len(terms))


def test_rare_words_are_forgotten_first():
    memo = Recent(2600)
    for i in range(100):
        new = memo.lacking({"often", f"w{i}"})
        assert ("often" in new) == (i == 0)
        memo.learn(new, [w.upper() for w in new])
        assert memo.known["often"] == "OFTEN" and len(memo.known) + len(memo.older) < 14


def test_fast_ids_equal_the_library():
    settings = tokenizer_settings(VOCABULARY)
    own, library, chosen = fast_encoder(settings), Tokenizer.from_file(VOCABULARY), random.Random(6)
    assert isinstance(own, RankEncoder)
    signs = ["\0", " ", "  ", "\n", "\n\n", "a", "the", "'s", ",", "***", "é", "½", "12", "日", "<|endoftext|>", "\x85", "\xa0", "_"]
    texts = ["".join(chosen.choices(signs, k=15)) for _ in range(5000)] + ["", " " * 1_100_000 + "x", "x" * 300_000]
    assert all(np.frombuffer(own.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)


def test_first_fit_decreasing_equals_a_plain_loop():
    lengths = np.random.default_rng(7).integers(1, 65, 500)
    numbers, offsets = packing.first_fit_decreasing(lengths, 64)
    filled = []
    for i in sorted(range(500), key=lambda i: (-lengths[i], i)):
        at = next((b for b, n in enumerate(filled) if n + lengths[i] <= 64), len(filled))
        filled += [0] * (at == len(filled))
        assert (numbers[i], offsets[i]) == (at, filled[at])
        filled[at] += lengths[i]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<title>no</title><p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  \n  3. c".replace("  \n", "\n")),
    ("<table><tr><th>name<th>n<tr><td>long name<td>12</table>", "name       n\nlong name  12"),
    ("<style>.x{display:none}</style><b class=x>no</b><i hidden>no</i>yes<script>'</p>'</script>", "yes"),
    ("<pre> a\n   b</pre>", " a\n   b"),
    ("<div>" * 3000 + "deep", "deep"),
    ("<div>" * 3000 + "<script>no</script><i hidden>no<b>no</b></i>yes<ul><li>a<li>b</ul>", "yes\n\n- a\n- b"),
    ("<span>" * 3000 + "<table><tr><td>a<td>b<tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<html><head><title>no</title>\n<body>one <b>two</b>", "one two"),
    ("<head><meta charset=utf-8><title>no</title> <b>one</b> two", "one two"),
    ("<head><style>b{}</style>one <i>two</i>", "one two"),
])
def test_page_text(html, text):
    assert page_text.visible_text(html) == text


def test_pages_keep_their_rows_and_columns(odd):
    rows = page_text.extract_text(odd.withColumn("html", F.col("text"))).collect()
    assert len(rows) == len(ODD) + 2 and {r.ids for r in rows} == {"clash", ""}


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns: pair 1 differs in its last turn, 2 is equal, 3 has one side.
    turns = [(1, c, t, r, x if t < 2 or c else "worse") for c in (True, False)
             for t, r, x in ((0, "system", None), (1, "user", "hi"), (2, "assistant", "better"))]
    turns += [(2, c, 0, "user", "x") for c in (True, False)] + [(3, True, 0, "assistant", "y"), (None, True, 0, "user", "z")]
    schema = "pair_id long, chosen boolean, turn int, role string, text string"
    rows = {r.pair_id: r for r in preferences.format_pairs(spark.createDataFrame(turns, schema)).collect()}
    assert set(rows) == {1, 2, 3} and [rows[i].differs for i in (1, 2, 3)] == [True, False, False]
    one = rows[1]
    assert one.n_shared == 2 and one.prompt.endswith("user\nhi<|im_end|>\n") and "better" not in one.prompt
    for side, spans, said in ((one.chosen, one.chosen_learned, "better"), (one.rejected, one.rejected_learned, "worse")):
        assert [side[s.start:s.end] for s in spans] == [said + "<|im_end|>\n"]


def test_search_equals_brute_force(spark, odd, empty):
    chosen = random.Random(4)
    texts = [" ".join(chosen.choices([f"w{min(int(chosen.expovariate(0.05)), 90)}" for _ in range(60)], k=40)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = search.search(docs, docs.filter("doc_id % 40 = 0"), k=5, query_terms=3).collect()
    counts = [Counter(re.findall(r"\w+", t)) for t in texts]
    df, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(counts)
    idf = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    code = lambda w: int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little", signed=True)
    for q in range(0, 400, 40):
        terms = sorted(counts[q], key=lambda w: (-counts[q][w] * idf[w], code(w)))[:3]
        scores = sorted(-sum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in terms if w in c) for c in counts)
        got = [r.score for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q]
        assert got == pytest.approx([-s for s in scores[:5] if s])
    assert {r.query_id for r in search.search(odd, odd).collect()} >= {3, 4, 5, 6, 8, 9}
    assert search.search(empty, empty).count() == 0


def test_search_asks_for_every_term(spark, monkeypatch):
    """Words that one text alone has don't displace those it shares with others."""
    monkeypatch.setattr(search, "SHARD_TERMS", 2000)
    monkeypatch.setattr(search, "FREQUENT", 20)
    chosen = random.Random(5)
    texts = [" ".join([*chosen.choices([f"w{i}" for i in range(80)], k=30), *(f"own{i}x{j}" for j in range(12))]) for i in range(200)]
    texts[150:170] = [texts[0]] * 20
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    rows = search.search(docs, docs.filter("doc_id % 20 = 0"), k=10).collect()
    counts = [Counter(t.split()) for t in [*texts, texts[3]]]
    df, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(counts)
    idf = {w: math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    for q in range(0, 200, 20):
        scores = [math.fsum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in counts[q] if w in c)
                  for c in counts[:200]]
        best = sorted(range(200), key=lambda d: (-round(scores[d], 9), d))[:10]
        got = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [r.doc_id for r in got] == best
        assert [r.score for r in got] == pytest.approx([scores[d] for d in best])


def test_search_copies_no_query_to_each_shard(spark, monkeypatch):
    """With many small shards and passes, a task still returns k documents a query at most."""
    texts = [" ".join(f"w{i * j % 37}" for j in range(12)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string").repartition(6)
    asked = docs.filter("doc_id % 10 = 0")
    whole = sorted(map(tuple, search.search(docs, asked, k=3).collect()))
    monkeypatch.setattr(search, "SHARD_TERMS", 50)
    monkeypatch.setattr(search, "QUERY_TERMS", 100)
    found = search.search(docs, asked, k=3)
    assert sorted(map(tuple, found.collect())) == whole and len(whole) == 3 * 30
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
