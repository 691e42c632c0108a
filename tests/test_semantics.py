"""Edge rows and recorded figures that pin the operators' semantics.

All rows here are built by the tests themselves.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import clean as CL
from reelframe.operators import columns as C
from reelframe.operators import explore as E
from reelframe.operators import features as FE
from reelframe.operators import similarity as R

RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RAW_SCHEMA.fields)


def raw_rows(spark, rows):
    """Raw catalog rows from dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in S.RAW_COLUMNS) for r in rows], RAW_DDL)


# --- recorded trend -------------------------------------------------------

COUNTS = [37, 45, 51, 59, 64, 80, 96, 88, 135, 152, 192, 185, 236, 286, 352, 555, 901, 1030,
          1146, 1030, 953, 592]


@pytest.fixture()
def series(spark):
    return spark.createDataFrame([(2000 + i, n) for i, n in enumerate(COUNTS)],
                                 "release_year int, title_count bigint")


# --- metrics --------------------------------------------------------------

def confusion_rows(spark, cells, model="m"):
    rows = []
    for (actual, predicted), n in cells.items():
        rows += [(model, actual, predicted)] * n
    return spark.createDataFrame(rows, "model string, label string, prediction string")


# --- parsing and cleaning edge rows ---------------------------------------

def test_dates_durations_and_tags(spark):
    raw = raw_rows(spark, [
        {"row_id": 1, "date_added": "9/25/2021", "duration": "90 min", "listed_in": "A, ,B"},
        {"row_id": 2, "date_added": " September 5, 2021", "duration": "2 Seasons", "listed_in": None},
        {"row_id": 3, "date_added": "2/30/2021", "duration": "90", "listed_in": "X,"},
        {"row_id": 4, "date_added": "pending", "duration": "unknown", "listed_in": ""},
    ])
    dates = {r.row_id: (r.date_added, r.month_added) for r in C.parse_dates(raw).collect()}
    assert dates[1] == (dt.date(2021, 9, 25), "September")
    assert dates[2] == (dt.date(2021, 9, 5), "September")
    assert dates[3] == (None, None) and dates[4] == (None, None)
    dur = {r.row_id: (r.duration_value, r.duration_unit) for r in C.split_duration(raw).collect()}
    assert dur == {1: (90, "min"), 2: (2, "Seasons"), 3: (9, "0"), 4: (None, None)}
    assert {r.row_id: r.duration_value for r in C.extract_number(raw).collect()}[3] == 90
    tags = {r.row_id: r.genres for r in C.split_tags(raw).collect()}
    assert tags[1] == ["A", "", "B"] and tags[2] is None and tags[3] == ["X", ""]
    dropped = {r.row_id: r.genres for r in C.split_tags(raw, drop_empty=True).collect()}
    assert dropped[1] == ["A", "B"]


def test_tag_features_and_primary_values(spark):
    df = spark.createDataFrame([(1, "A, ,B", "X,"), (2, "", "Y"), (3, ", Z", "Unknown")],
                               "row_id long, listed_in string, country string")
    feats = {r.row_id: (r.secondary_genre, r.num_genres, r.num_countries) for r in C.tag_features(df).collect()}
    assert feats == {1: ("B", 2, 2), 2: ("None", 1, 1), 3: ("None", 1, 1)}
    prim = {r.row_id: (r.primary_genre, r.primary_country) for r in C.primary_values(df).collect()}
    assert prim == {1: ("A", "X"), 2: ("Unknown", "Y"), 3: ("", "Unknown")}


def test_normalize_text_splits_accents(spark):
    df = spark.createDataFrame([(1, "Amélie: Sci-Fi!")], "row_id long, content string")
    assert C.normalize_text(df).first().content_clean == "am lie sci fi"


def test_cleaning_order(spark):
    base = {"show_id": "s1", "type": S.MOVIE, "title": "T", "director": "D"}
    raw = raw_rows(spark, [
        {**base, "row_id": 1, "country": " Not Given"},
        {**base, "row_id": 2, "show_id": "s2", "country": None},
        {**base, "row_id": 3, "show_id": "s2", "country": "Not Given"},
        {**base, "row_id": 4, "show_id": "s3", "country": "X"},
        {**base, "row_id": 5, "show_id": "s3", "country": "X "},
        {**base, "row_id": 6, "show_id": "s4", "director": " ", "country": "X"},
    ])
    clean = {r.row_id: r for r in CL.clean_catalog(raw).collect()}
    assert clean[1].country == "Not Given"
    assert 2 in clean and 3 not in clean and clean[2].country == "Unknown"
    assert 4 in clean and 5 in clean and clean[5].country == "X"
    assert clean[6].director == "Unknown"


def test_median_imputation_interpolates(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, None])], "row_id long, x int")
    out = {r.row_id: r.x for r in CL.impute_median(df, ["x"]).collect()}
    assert out[4] == 2.5


def test_country_counts_whole_and_first(spark):
    df = spark.createDataFrame([(1, "X, Y"), (2, "X"), (3, "Unknown")], "row_id long, country string")
    whole = {r.country: r.n for r in E.top_countries(df).collect()}
    assert whole == {"X, Y": 1, "X": 1}
    prim = df.select("country", C.first_part("country").alias("primary_country"),
                     F.lit("A").alias("primary_genre"))
    firsts = {r.value: r.n for r in E.top_primary_values(prim).filter("field = 'primary_country'").collect()}
    assert firsts == {"X": 2, "Unknown": 1}


def test_repeats_are_dropped_without_shuffling_other_rows(spark):
    rows = [{"row_id": i, "show_id": f"s{i}", "title": f"T{i}"} for i in range(40)]
    # Nulls don't change a hash: these two share one, and are no copies.
    rows += [{"row_id": 50, "director": "x"}, {"row_id": 51, "cast": "x"}]
    rows += [{**rows[3], "row_id": 60}, {**rows[3], "row_id": 2_000}, {**rows[40], "row_id": 61}]
    raw = raw_rows(spark, rows)
    found = CL.drop_exact_duplicates(raw)
    assert sorted(r.row_id for r in found.collect()) == [*range(40), 50, 51]
    grouped = CL.drop_exact_duplicates(raw.filter("row_id < 40"))
    assert grouped.count() == 40
    assert "LeftAnti" in found._jdf.queryExecution().executedPlan().toString()


# --- similarity -----------------------------------------------------------

def base_rows(spark, texts, types=None):
    types = types or [S.MOVIE] * len(texts)
    rows = [(i + 1, f"t{i + 1}", ty, text, "", "", "", "") for i, (text, ty) in enumerate(zip(texts, types))]
    return spark.createDataFrame(
        rows, "row_id long, title string, type string, listed_in string, director string, cast string, "
              "country string, description string")


def weights_of(spark, texts, stop_words=()):
    base = base_rows(spark, texts)
    counts = R.term_counts(base, base.sparkSession.createDataFrame([(w,) for w in stop_words], "term string"))
    vocab = R.build_vocabulary(counts)
    return base, vocab, R.tfidf_weights(base, counts, vocab)


def test_tfidf_and_cosine_worked_example(spark):
    base, vocab, w = weights_of(spark, ["aa bb", "aa cc", "aa bb bb"])
    n = 3
    idf = {r.term: math.log((1 + n) / (1 + r.df)) + 1 for r in vocab.collect()}
    assert idf["aa"] == pytest.approx(1.0)
    assert idf["bb"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["cc"] == pytest.approx(1.693147, abs=1e-6)
    norms = w.groupBy("row_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in norms)
    seeds = spark.createDataFrame([(10 + i, i) for i in (1, 2, 3)], "seed_id long, row_id long")
    scores = {(r.seed_id - 10, r.row_id): r.score for r in R.seed_cosine_scores(w, seeds).collect()}
    assert scores[(1, 2)] == pytest.approx(0.311917, abs=1e-6)
    assert scores[(1, 3)] == pytest.approx(0.958265, abs=1e-6)
    assert scores[(2, 3)] == pytest.approx(0.184075, abs=1e-6)
    assert all(scores[(a, b)] == pytest.approx(scores[(b, a)]) for a, b in scores)
    assert all(a != b for a, b in scores)


def test_terms_are_counted_within_rows(spark):
    counts = R.term_counts(base_rows(spark, ["aa bb b", "bb aa bb", ""]))
    assert {(r.row_id, r.term): r.tf for r in counts.collect()} == {(1, "aa"): 1, (1, "bb"): 1, (2, "aa"): 1, (2, "bb"): 2}
    assert "hashpartitioning" not in counts._jdf.queryExecution().toString()


def test_term_weights_need_no_shuffle_of_postings(spark):
    texts = ["aa bb b", "aa cc aa the", "aa bb bb", "", "the", "zz"]
    base, vocab, w = weights_of(spark, texts, ["the"])
    own = R.tfidf_weights(base, None, vocab)
    want = {(r.row_id, r.term): r.weight for r in w.collect()}
    assert {(r.row_id, r.term): r.weight for r in own.collect()} == pytest.approx(want)
    assert R.tfidf_weights(base, None, vocab.limit(0)).count() == 0
    assert "hashpartitioning" not in own._jdf.queryExecution().toString()


def test_seed_without_terms_gets_lowest_other_rows(spark):
    base, _, w = weights_of(spark, ["", "aa bb", "cc dd", "ee ff", "gg hh"])
    seeds = spark.createDataFrame([(7, 1)], "seed_id long, row_id long")
    recs = R.recommend_similar(w, seeds, base, 3).orderBy("rank").collect()
    assert [(r.row_id, r.score) for r in recs] == [(2, 0.0), (3, 0.0), (4, 0.0)]


def hand_weights(spark, vectors):
    return spark.createDataFrame([(rid, t, float(v)) for rid, vec in vectors.items() for t, v in vec.items()],
                                 "row_id long, term string, weight double")


def test_diverse_penalty_prefers_other_type(spark):
    base = base_rows(spark, ["", "", ""], [S.MOVIE, S.MOVIE, S.SHOW])
    w = hand_weights(spark, {1: {"a": 1.0}, 2: {"a": 0.70, "b": math.sqrt(1 - 0.49)},
                             3: {"a": 0.69, "c": math.sqrt(1 - 0.69 ** 2)}})
    seeds = spark.createDataFrame([(9, 1)], "seed_id long, row_id long")
    rec = R.recommend_diverse(w, seeds, base, n=1).collect()
    assert [(r.row_id, r.similarity) for r in rec] == [(3, 0.69)]


def test_diverse_pool_is_cut_before_penalty(spark):
    base = base_rows(spark, ["", "", "", ""], [S.MOVIE, S.MOVIE, S.MOVIE, S.SHOW])
    w = hand_weights(spark, {1: {"a": 1.0}, 2: {"a": 0.700, "b": math.sqrt(1 - 0.49)},
                             3: {"a": 0.699, "c": math.sqrt(1 - 0.699 ** 2)},
                             4: {"a": 0.698, "d": math.sqrt(1 - 0.698 ** 2)}})
    seeds = spark.createDataFrame([(9, 1)], "seed_id long, row_id long")
    rec = R.recommend_diverse(w, seeds, base, n=1).collect()
    assert [(r.row_id, r.similarity) for r in rec] == [(2, 0.7)]


def test_genre_overlap_is_asymmetric(spark):
    base = spark.createDataFrame([(1, "A, B, C"), (2, "A")], "row_id long, listed_in string")
    pairs = spark.createDataFrame([(1, 1, 2), (2, 2, 1)], "seed_id long, seed_row long, row_id long")
    got = {r.seed_id: r.overlap for r in R.genre_overlap(pairs, base).collect()}
    assert got[1] == pytest.approx(1 / 3) and got[2] == pytest.approx(1.0)


def test_resolve_takes_lowest_id_and_drops_absent(spark):
    base = spark.createDataFrame([(4, "X"), (9, "X"), (5, None)], "row_id long, title string")
    req = spark.createDataFrame([(1, 1, 1, "X"), (2, 1, 2, "Nope"), (3, 1, 3, None)],
                                "seed_id long, list_id long, priority int, title string")
    got = [(r.seed_id, r.row_id) for r in R.resolve_seeds(req, base).collect()]
    assert got == [(1, 4)]


def test_similar_pairs_equal_brute_force(spark):
    texts = ["aa bb cc", "aa bb cc", "aa bb cd", "zz yy", "zz yy xx", "", "aa", "qq ww ee rr", "qq ww ee rr tt"]
    _, _, w = weights_of(spark, texts)
    got = {(r.row_a, r.row_b): r.score for r in R.similar_pairs(w, 0.5).collect()}
    a, b = w.alias("a"), w.alias("b")
    brute = (a.join(b, "term").filter(F.col("a.row_id") < F.col("b.row_id"))
             .groupBy(F.col("a.row_id").alias("x"), F.col("b.row_id").alias("y"))
             .agg(F.sum(F.col("a.weight") * F.col("b.weight")).alias("s")).filter("s >= 0.5"))
    want = {(r.x, r.y): r.s for r in brute.collect()}
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert got[(1, 2)] == pytest.approx(1.0)


# --- features and sampling ------------------------------------------------

def labelled(spark, n_movie, n_show, parts=3):
    rows = [(i, S.MOVIE) for i in range(n_movie)] + [(n_movie + i, S.SHOW) for i in range(n_show)]
    return spark.createDataFrame(rows, "row_id long, label string").repartition(parts)


def test_quotas_by_largest_remainder(spark):
    q = {r.label: r.quota for r in FE.class_quotas(labelled(spark, 6126, 2664), "label", 0.2).collect()}
    assert q == {S.MOVIE: 1225, S.SHOW: 533}


def test_split_is_exact_disjoint_and_partitioning_free(spark):
    df = labelled(spark, 700, 301)
    a = FE.train_test_split(df)
    b = FE.train_test_split(df.repartition(7))
    flags_a = {r.row_id: r.is_test for r in a.collect()}
    flags_b = {r.row_id: r.is_test for r in b.collect()}
    assert flags_a == flags_b and len(flags_a) == 1001
    assert sum(flags_a.values()) == math.ceil(0.2 * 1001)
    plain = FE.train_test_split(df, stratify=False)
    assert plain.filter("is_test").count() == math.ceil(0.2 * 1001)


def test_oversampling_laws(spark):
    train = labelled(spark, 500, 120)
    out = FE.oversample_minority(train)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {S.MOVIE: 500, S.SHOW: 500}
    movie_copies = out.filter(F.col("label") == S.MOVIE).groupBy("row_id").count()
    assert movie_copies.filter("count > 1").count() == 0
    keys = out.select("row_id", "copy").distinct().count()
    assert keys == out.count()
    again = FE.oversample_minority(train.repartition(5))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(100).select(F.col("id").alias("row_id"), F.col("id").cast("string").alias("title"))
    a = [r.row_id for r in R.sample_rows(df, 25, 42).collect()]
    b = [r.row_id for r in R.sample_rows(df.repartition(9), 25, 42).collect()]
    assert len(set(a)) == 25 and sorted(a) == sorted(b)
    assert R.sample_rows(df.limit(3), 25, 42).count() == 3


def test_unseen_values_encode_to_zero(spark):
    dictionary = spark.createDataFrame([("f", "A", 0), ("f", "B", 1)], "feature string, value string, code int")
    rows = spark.createDataFrame([(1, "B"), (2, "Z"), (3, None)], "id long, f string")
    got = {r.id: r.f_enc for r in FE.apply_encoding(rows, dictionary, ["f"]).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_label_encoding_sorted_with_null_text(spark):
    rows = spark.createDataFrame([("b",), ("a",), (None,), ("B",)], "f string")
    got = {r.value: r.code for r in FE.label_encode(rows, ["f"]).collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "nan": 3}


def test_ambiguity_flag(spark):
    req = spark.createDataFrame([(1, "R", "TV Dramas"), (2, "TV-MA", "TV Dramas"), (3, None, "TV"), (4, "PG", "None")],
                                "request_id long, rating string, secondary_genre string")
    got = {r.request_id: r.ambiguous for r in FE.flag_ambiguous(req).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_single_row_class_is_copied_densely(spark):
    train = labelled(spark, 60, 1)
    out = FE.oversample_minority(train)
    copies = sorted(r.copy for r in out.filter(F.col("label") == S.SHOW).collect())
    assert copies == list(range(60))
