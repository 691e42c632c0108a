"""Classifiers after saving and loading, folds, and results with known values.

All rows are made up, small enough to tell the right values.
"""

import pytest
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import classify as M
from reelframe.operators import features as FE
from reelframe.plans import classifier as CF
from reelframe.sources import store


@pytest.fixture(scope="module")
def clean(spark):
    """Shows have one to nine seasons, movies 60 minutes and more; both kinds of
    genre occur with either, so that only the duration tells them apart."""
    rows = [(i, S.SHOW if i % 3 == 0 else S.MOVIE, ["Drama", "Comedy", "TV Drama"][i % 4 % 3], "France" if i % 5 else "Spain",
             "R" if i % 2 else "PG", 2000 + i % 20, 2010 + i % 7, i % 9 + 1 if i % 3 == 0 else 60 + i % 50, S.UNKNOWN if i % 6 == 0 else "A B")
            for i in range(300)]
    return spark.createDataFrame(rows, "row_id long, type string, listed_in string, country string, rating string, release_year int, "
                                       "year_added int, duration_value int, director string").checkpoint()


@pytest.mark.parametrize("best", ["logistic", "forest"])
def test_a_saved_classifier_predicts_the_same(spark, clean, scratch, best):
    data = CF.batch_split(clean)
    _, models, before = M.compare_models(data.train, data.test, FE.FULL, 32, forest=(5, 3))
    scale = models["scale"] if best == "logistic" else {}
    path = CF.save_classifier(models[best], data.dictionary, scratch, {"scale": CF.scale_table(scale)})
    audit = {r.row_id: r for r in CF.type_audit(clean, path).collect()}
    assert len(audit) == 300 and all(0.5 <= r.confidence <= 1 for r in audit.values())
    assert all(r.contradicts == (r.type != r.predicted_type) for r in audit.values())
    for r in before.filter(F.col("model") == best).collect():
        assert audit[r.row_id].predicted_type == r.prediction
        assert audit[r.row_id].confidence == pytest.approx(max(r.p_movie, 1 - r.p_movie), abs=1e-12)


def test_the_report_saves_its_best_model_whole(spark, clean, scratch):
    ranking = CF.type_classifier_report(clean, scratch, forest=(5, 3))
    best = ranking.filter("preset = 'full' AND rank = 1").first()
    audit = CF.type_audit(clean, store.latest(spark, f"{scratch}/best_classifier"))
    test = CF.batch_split(clean).test.select(S.ID)
    assert audit.join(test, S.ID).agg(F.avg((~F.col("contradicts")).cast("double"))).first()[0] == pytest.approx(best.accuracy)
    # The duration alone separates the types.
    assert best.accuracy == 1.0 and store.load(spark, f"{scratch}/leakage").first().best_full_accuracy == 1.0
    importance = {r.feature: r.importance for r in store.load(spark, f"{scratch}/feature_importance").collect()}
    assert max(importance, key=importance.get) == "duration_value" and sum(importance.values()) == pytest.approx(1)


def test_every_row_is_predicted_once_per_model(spark, clean):
    rows = FE.prepare_features(clean, "fair")
    found = CF.cross_validate(rows, None, FE.PRESETS["fair"], forest=(3, 3)).cache()
    assert found.groupBy("model", S.ID).count().filter("count = 1").count() == 900
    sizes = {(r.label, r.fold): r["count"] for r in found.filter("model = 'tree'").groupBy("label", "fold").count().collect()}
    assert sizes == {(label, fold): n // 5 + (fold <= n % 5) for label, n in ((S.MOVIE, 200), (S.SHOW, 100)) for fold in range(1, 6)}


def test_folds_do_not_depend_on_the_partitioning(spark):
    rows = spark.range(1003).select(F.col("id").alias(S.ID), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("label"))
    one, other = (FE.class_positions(r, "label", 7) for r in (rows.coalesce(1), rows.repartition(13, F.rand(1))))
    assert one.exceptAll(other).count() == 0
    assert [r["count"] for r in one.groupBy("label").agg(F.countDistinct("position").alias("count"), F.max("position")).orderBy("label").collect()] == [251, 752]


def test_standard_scale_has_the_training_rows_mean_and_deviation(spark):
    train = spark.createDataFrame([(1, 2.0, 5), (2, 4.0, 5), (3, 9.0, 5)], "row_id long, x double, same int")
    scale = FE.fit_standard_scale(train, ["x", "same"])
    assert scale["x"] == (5.0, pytest.approx((26 / 3) ** 0.5)) and scale["same"] == (5.0, 1.0)
    assert [r.x for r in FE.apply_standard_scale(train, scale).orderBy(S.ID).collect()] == pytest.approx(
        [(v - 5) / (26 / 3) ** 0.5 for v in (2, 4, 9)])


def test_a_tree_finds_the_only_boundary(spark):
    rows = spark.createDataFrame([(i, S.MOVIE if i < 60 else S.SHOW, int(i >= 60), i, 0) for i in range(100)],
                                 "row_id long, label string, label_code int, x int, y int")
    model = M.train_tree(rows, ["x", "y"], depth=2, max_bins=128)
    assert M.predict(model, rows).filter("prediction <> label").count() == 0
    assert model.stages[-1].numNodes == 3
