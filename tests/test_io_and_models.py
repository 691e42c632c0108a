"""Saved tables, deliveries, streaming and fitted models.

All inputs are built by the tests; paths live in fresh temporary folders.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe import schema as S
from reelframe.operators import classify as M
from reelframe.operators import columns as C
from reelframe.plans import classifier as CF
from reelframe.sources import store
from reelframe.sources.csv import read_catalog_csv, receive_catalog_csv


def test_uncommitted_version_is_never_read(spark, scratch):
    base = os.path.join(scratch, "t")
    assert store.load(spark, base) is None
    store.save(spark.range(3), base)
    # A save that stopped before its commit marker: data written, no marker.
    _, path = store.new_version(base)
    spark.range(10).write.parquet(path)
    assert store.load(spark, base).count() == 3
    store.save(spark.range(5), base)
    assert store.load(spark, base).count() == 5


def test_csv_fields_quotes_and_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "d.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('"id","a","b"\n"1","x ""y"", z","NA"\n"2"," NA","line\nbreak"\n3,,"none"\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType())])
    rows, rejected = read_catalog_csv(spark, path, schema)
    got = {r.id: (r.a, r.b) for r in rows.collect()}
    assert got == {1: ('x "y", z', None), 2: (" NA", "line\nbreak"), 3: (None, "none")}
    assert rejected.collect() == []


def test_list_literal_round_trip(spark):
    df = spark.createDataFrame([(1, ["a", "it's", 'say "hi"', "", "back\\slash"]), (2, None), (3, [])],
                               "row_id long, genres array<string>")
    from reelframe.functions import list_literal
    text = df.select("row_id", list_literal("genres").alias("genres"))
    back = {r.row_id: r.genres for r in C.parse_tag_list(text).collect()}
    assert back == {1: ["a", "it's", 'say "hi"', "", "back\\slash"], 2: None, 3: []}
    plain = spark.createDataFrame([(4, "A, B")], "row_id long, genres string")
    assert C.parse_tag_list(plain).first().genres == ["A", "B"]


def small_training_rows(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    y = (x1 + 0.5 * x2 + rng.normal(scale=0.5, size=n) > 0).astype(int)
    rows = [(i, S.SHOW if y[i] else S.MOVIE, int(y[i]), float(x1[i]), float(x2[i])) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, label string, label_code int, x1 double, x2 double")


def test_logistic_reaches_the_penalised_optimum(spark):
    df = small_training_rows(spark)
    model = M.train_logistic(df, ["x1", "x2"])
    coef = {r.term: r.coefficient for r in M.logistic_coefficients(model, ["x1", "x2"]).collect()}
    rows = df.collect()
    X = np.array([[r.x1, r.x2] for r in rows])
    s = np.array([1.0 if r.label_code == 1 else -1.0 for r in rows])
    w = np.array([coef["x1"], coef["x2"]])
    b = coef["intercept"]
    margin = s * (X @ w + b)
    g = -s / (1 + np.exp(margin))
    grad_w = X.T @ g + w
    grad_b = g.sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_forest_beats_majority_and_reloads(spark, scratch):
    df = small_training_rows(spark)
    model = M.train_forest(df, ["x1", "x2"], trees=20, depth=5, seed=42)
    preds = M.predict(model, df, "forest")
    acc = preds.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = max(df.filter(F.col("label_code") == 1).count(), df.filter(F.col("label_code") == 0).count()) / df.count()
    assert acc > majority
    assert preds.filter((F.col("p_movie") < 0) | (F.col("p_movie") > 1)).count() == 0
    base = os.path.join(scratch, "model")
    CF.save_model(model, base)
    again = M.predict(CF.load_model(spark, base), df, "forest")
    assert sorted(map(tuple, preds.collect())) == sorted(map(tuple, again.collect()))
    dictionary = spark.createDataFrame([("rating", "TV-MA", 1)], "feature string, value string, code int")
    base = os.path.join(scratch, "classifier")
    assert CF.load_classifier(spark, base) is None
    CF.save_classifier(model, dictionary, base)
    again, codes = CF.load_classifier(spark, base)
    assert sorted(map(tuple, preds.collect())) == sorted(map(tuple, M.predict(again, df, "forest").collect()))
    assert codes.collect() == dictionary.collect()
    importance = M.feature_importance(model, ["x1", "x2"], leaky=("x2",)).collect()
    assert sum(r.importance for r in importance) == pytest.approx(1.0)
    assert {r.feature: r.leaky for r in importance} == {"x1": False, "x2": True}


def test_rejected_records_are_saved(spark, scratch):
    # Made up for the test: the second record has letters where a number belongs.
    schema = "row_id long, title string"
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "delivery.csv"), "w") as f:
        f.write('"row_id","title"\n"1","First"\n"two","Second"\n"3","Third"\n')
    quarantine = os.path.join(scratch, "rejected")
    rows = receive_catalog_csv(spark, os.path.join(scratch, "in"), quarantine, StructType.fromDDL(schema))
    assert [tuple(r) for r in rows.orderBy("row_id").collect()] == [(1, "First"), (3, "Third")]
    assert ["Second" in r[1] for r in store.load(spark, quarantine).collect()] == [True]
