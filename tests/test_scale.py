"""What must hold for very large tables, new deliveries and interrupted runs."""

import os

from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import classify as M
from reelframe.operators import features as FE
from reelframe.operators import profile as P
from reelframe.operators import similarity as R
from reelframe.plans import jobs as J
from reelframe.plans import queries as Q
from reelframe.session import workspace
from tests.test_plans import plan_text
from tests.test_semantics import base_rows, raw_rows


def test_quotas_of_ten_billion_rows(spark):
    counts = spark.createDataFrame([("Movie", 7_000_000_001), ("TV Show", 2_999_999_999)], "label string, n_c long")
    quotas = {r.label: r.quota for r in FE.quotas_of_counts(counts, "label", 0.2).collect()}
    assert quotas == {"Movie": 1_400_000_000, "TV Show": 600_000_000}


def test_every_code_of_a_large_dictionary_gets_a_bin(spark):
    dictionary = spark.range(5000).select(F.lit("country").alias("feature"), F.col("id").alias("code"))
    assert M.max_bins_for(dictionary) == 5001


def test_long_stop_list(spark):
    base = raw_rows(spark, [{"row_id": 1, "description": "word7 kept word149999"}]).withColumn("genres", F.array().cast("array<string>"))
    stops = spark.range(150_000).select(F.concat(F.lit("word"), "id").alias("term"))
    all_terms = {r.term for r in R.term_counts(base).collect()}
    assert all_terms - {r.term for r in R.term_counts(base, stops).collect()} == {"word7", "word149999"}


def test_new_delivery_reaches_the_term_weights(spark, scratch):
    first = [{"row_id": i, "show_id": f"s{i}", "type": S.MOVIE, "title": f"T{i}", "description": "first words"} for i in (1, 2)]
    spark.createDataFrame([("the",)], "term string").write.parquet(f"{scratch}/stop_terms.parquet")
    raw_rows(spark, first).write.parquet(f"{scratch}/catalog_raw.parquet")
    J.clean_catalog_job(spark, scratch)
    assert "second" not in {r.term for r in Q.tfidf_weights(spark, scratch).collect()}
    more = raw_rows(spark, [{**first[0], "row_id": 3, "show_id": "s3", "description": "second delivery"}])
    more.write.mode("append").parquet(f"{scratch}/catalog_raw.parquet")
    J.clean_catalog_job(spark, scratch)
    assert "second" in {r.term for r in Q.tfidf_weights(spark, scratch).filter("row_id = 3").collect()}


def test_identical_content_is_grouped_whatever_its_size(spark):
    rows = [(i, "same words" if i % 3 else f"own {i}") for i in range(3000)] + [(3000, ""), (3001, "")]
    found = P.identical_content_groups(spark.createDataFrame(rows, "row_id long, content_clean string")).collect()
    assert {r.row_id for r in found} == {i for i in range(3000) if i % 3}
    assert {(r.group_row_id, r.n) for r in found} == {(1, 2000)}


def test_film_ratings_with_tv_genres(spark):
    rows = [(1, S.MOVIE, "R", ["Heist Films", "TV Comedies"]), (2, S.MOVIE, "NR", ["TV Comedies"]), (3, S.MOVIE, "r", ["TV"]),
            (4, S.SHOW, "PG", ["TV Dramas"]), (5, S.MOVIE, None, ["TV"]), (6, S.MOVIE, "G", None), (7, S.MOVIE, "G", ["TV A", "B"])]
    found = P.rating_genre_conflicts(spark.createDataFrame(rows, "row_id long, type string, rating string, genres array<string>"))
    assert sorted(map(tuple, found.collect())) == [
        (1, S.MOVIE, "R", "TV Comedies", True, 2), (4, S.SHOW, "PG", "TV Dramas", False, 1), (7, S.MOVIE, "G", "TV A", False, 2)]


def test_saved_weights_repeat_few_values(spark, tables):
    """The saved table holds each weight before scaling, which compresses."""
    Q.tfidf_weights(spark, tables)
    root = workspace(spark, tables, Q.WEIGHTS_LAYOUT)
    saved = spark.read.parquet(f"{root}/*/*/weights/versions/*").select(F.explode("weights").alias("w"))
    assert saved.distinct().count() < saved.count() / 20
    norms = Q.tfidf_weights(spark, tables).groupBy("row_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_catalog_is_not_shuffled_for_a_few_recommendations(spark):
    base = base_rows(spark, ["aa bb", "aa cc", "aa bb bb", "cc dd"])
    weights = R.title_vectors(base, R.build_vocabulary(R.term_counts(base)))
    seeds = spark.createDataFrame([(7, 1), (8, 4)], "seed_id long, row_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the catalog were large
    try:
        detailed = R.recommend_similar(weights, seeds, base, 2).join(base.select("row_id", "title"), "row_id")
        for found in (detailed, R.recommend_diverse(weights, seeds, base, 1)):
            assert "SortMergeJoin" not in plan_text(found) and found.select("seed_id").distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
