"""Classifier jobs: batch comparison with a leakage check, the dashboard's
class-balanced forest, and batch scoring with a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import classify as M
from reelframe.operators import features as FE
from reelframe.operators.metrics import classification_metrics, classification_report, confusion_matrix
from reelframe.sources import store

BATCH_CATEGORICAL = ["primary_genre", "primary_country", "rating"]
SERVING_CATEGORICAL = ["primary_genre", "secondary_genre", "primary_country", "rating"]


@dataclass
class SplitData:
    """Coded rows, their dictionary and an exact split, materialised once so
    every model sees the same rows."""
    coded: DataFrame
    dictionary: DataFrame
    split: DataFrame
    train: DataFrame
    test: DataFrame


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    return df.checkpoint(eager=True)


def make_split(raw_features: DataFrame, categorical, stratify: bool = True, seed: int = 42,
               test: float = 0.2) -> SplitData:
    coded, dictionary = FE.encode_features(raw_features, categorical)
    coded = _materialise(coded)
    dictionary = _materialise(dictionary)
    split = _materialise(FE.train_test_split(coded, test, seed, stratify))
    flagged = coded.join(split.select(S.ID, "is_test"), S.ID)
    return SplitData(coded, dictionary, split, flagged.filter(~F.col("is_test")),
                     flagged.filter(F.col("is_test")))


def batch_split(clean: DataFrame, stratify: bool = True) -> SplitData:
    return make_split(FE.catalog_features(clean), BATCH_CATEGORICAL, stratify)


# ---------------------------------------------------------------------------
# Batch comparison ('full' and 'fair' presets)

@dataclass
class Comparison:
    rows: DataFrame
    rankings: dict
    models: dict
    predictions: dict
    split: SplitData


def compare_presets(clean: DataFrame, presets=("full", "fair"), forest=(200, 10)) -> Comparison:
    data = batch_split(clean)
    bins = M.max_bins_for(data.dictionary)
    rankings, models, preds, rows = {}, {}, {}, None
    for p in presets:
        ranking, fitted, pr = M.compare_models(data.train, data.test, FE.PRESETS[p], bins, forest=forest)
        ranking = _materialise(ranking)
        rankings[p], models[p], preds[p] = ranking, fitted, pr
        part = ranking.select(F.lit(p).alias("preset"), "model", "accuracy", "weighted_precision",
                              "weighted_recall", "weighted_f1", "rank")
        rows = part if rows is None else rows.unionByName(part)
    return Comparison(rows, rankings, models, preds, data)


def type_classifier_report(clean: DataFrame, out_base: str, forest=(200, 10)) -> DataFrame:
    """Compare the three models on 'full' and 'fair', and save the
    comparison, the leakage verdict, forest importances, the best 'full'
    model's confusion matrix and report, and that model with its dictionary
    and scaling as one version."""
    cmp = compare_presets(clean, forest=forest)
    leakage = M.leakage_analysis(cmp.rankings["full"], cmp.rankings["fair"])
    importance = M.feature_importance(cmp.models["full"]["forest"], FE.FULL)
    best = cmp.rankings["full"].filter(F.col("rank") == 1).select("model").first()[0]
    best_preds = cmp.predictions["full"].filter(F.col("model") == best)
    store.save_tables({
        "model_comparison": cmp.rows, "leakage": leakage, "feature_importance": importance,
        "confusion_matrix": confusion_matrix(best_preds),
        "classification_report": classification_report(best_preds),
    }, out_base)
    scale = cmp.models["full"]["scale"] if best == "logistic" else {}
    save_classifier(cmp.models["full"][best], cmp.split.dictionary, f"{out_base}/best_classifier",
                    {"scale": scale_table(scale)})
    return cmp.rows


# ---------------------------------------------------------------------------
# Dashboard classifier (class-balanced forest)

@dataclass
class BalancedRun:
    summary: DataFrame
    model: PipelineModel
    dictionary: DataFrame
    split: SplitData
    balanced: DataFrame
    predictions: DataFrame
    genre_blind_model: PipelineModel


def balanced_training_rows(data: SplitData, seed: int = 42) -> DataFrame:
    """Training rows after oversampling, with their class weight."""
    draws = FE.oversample_minority(data.train.select(S.ID, "label"), "label", seed)
    rows = draws.select(S.ID, "copy").join(data.train, S.ID)
    weights = FE.balanced_class_weights(rows).select("label", "weight")
    return _materialise(rows.join(weights, "label"))


def balanced_classifier(serving: DataFrame, forest=(300, 12), blind_forest=(200, 10),
                        seed: int = 42) -> BalancedRun:
    data = make_split(FE.serving_features(serving), SERVING_CATEGORICAL)
    bins = M.max_bins_for(data.dictionary)
    balanced = balanced_training_rows(data, seed)
    model = M.train_forest(balanced, FE.BALANCED, forest[0], forest[1], seed, bins, weight_col="weight")
    blind = M.train_forest(balanced, FE.GENRE_BLIND, blind_forest[0], blind_forest[1], seed, bins,
                           weight_col="weight")
    preds = _materialise(M.predict(model, data.test, "forest"))
    blind_preds = M.predict(blind, data.test, "genre_blind")
    metrics = classification_metrics(preds)
    blind_acc = classification_metrics(blind_preds).select("accuracy").scalar()
    n_test = data.test.select(F.count(F.lit(1))).scalar()
    n_train = data.train.select(F.count(F.lit(1))).scalar()
    n_bal = balanced.select(F.count(F.lit(1))).scalar()
    summary = metrics.select(n_train.alias("n_train"), n_bal.alias("n_train_balanced"),
                             n_test.alias("n_test"), F.col("accuracy").alias("test_accuracy"),
                             "balanced_accuracy", blind_acc.alias("genre_blind_accuracy"))
    return BalancedRun(summary, model, data.dictionary, data, balanced, preds, blind)


def save_model(model: PipelineModel, base: str) -> str:
    """Save a fitted pipeline as a new committed version under base."""
    version, path = store.new_version(base)
    model.write().save(path)
    store.commit(_session(), base, version)
    return path


def load_model(spark: SparkSession, base: str) -> PipelineModel | None:
    path = store.latest(spark, base)
    return None if path is None else PipelineModel.load(path)


def _session() -> SparkSession:
    return SparkSession.getActiveSession()


def save_classifier(model: PipelineModel, dictionary: DataFrame, base: str,
                    tables: dict[str, DataFrame] | None = None) -> str:
    """Save a model, the dictionary that codes its inputs and any further
    tables that it needs as one version, so that a reader never pairs one with
    another fit's."""
    version, path = store.new_version(base)
    model.write().save(f"{path}/model")
    for name, table in {"dictionary": dictionary, **(tables or {})}.items():
        table.write.parquet(f"{path}/{name}")
    store.commit(dictionary.sparkSession, base, version)
    return path


def load_classifier(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame] | None:
    """The newest saved (model, dictionary), or None."""
    path = store.latest(spark, base)
    if path is None:
        return None
    return PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/dictionary")


def scale_table(scale: dict[str, tuple[float, float]]) -> DataFrame:
    """The parameters of fit_standard_scale as a table; none if inputs aren't scaled."""
    return _session().createDataFrame([(c, m, s) for c, (m, s) in scale.items()], "feature string, mean double, deviation double")


def type_audit(clean: DataFrame, path: str) -> DataFrame:
    """(row_id, type, predicted_type, confidence, contradicts): every title
    scored with the classifier saved in the version folder `path`.

    Inputs are coded with its dictionary and, if it was fitted on scaled ones,
    scaled as they were; nothing is fitted here.
    """
    spark = clean.sparkSession
    model, dictionary = PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/dictionary")
    # One row per feature.
    scale = {r.feature: (r.mean, r.deviation) for r in spark.read.parquet(f"{path}/scale").collect()}
    rows = FE.apply_encoding(FE.catalog_features(clean), dictionary, BATCH_CATEGORICAL, null_as_text=True)
    scored = M.predict(model, FE.apply_standard_scale(rows.withColumn("label_code", F.lit(0)), scale))
    return scored.select(S.ID, F.col("label").alias("type"), F.col("prediction").alias("predicted_type"),
                         F.greatest("p_movie", 1 - F.col("p_movie")).alias("confidence"),
                         (~F.col("prediction").eqNullSafe(F.col("label"))).alias("contradicts"))


def cross_validate(rows: DataFrame, dictionary: DataFrame | None, cols, folds: int = 5, seed: int = 42,
                   forest=(200, 10)) -> DataFrame:
    """(model, fold, row_id, label, prediction, p_movie): every row predicted
    once by each of the three classifiers, fitted on the other folds.

    Folds are stratified: of a class with n rows, fold f gets n / folds rows,
    rounded down, and one more if f is at most the remainder.  They depend on
    the seed and row_id alone.
    """
    dealt = _materialise(rows.join(FE.class_positions(rows, "label", seed).select(
        S.ID, (F.col("position") % folds + 1).cast("int").alias("fold")), S.ID))
    bins = M.max_bins_for(dictionary)
    found = None
    for fold in range(1, folds + 1):
        train, test = dealt.filter(F.col("fold") != fold), dealt.filter(F.col("fold") == fold)
        predictions = M.compare_models(train, test, cols, bins, seed, forest)[2].withColumn("fold", F.lit(fold))
        found = predictions if found is None else found.unionByName(predictions)
    return found.select("model", "fold", S.ID, "label", "prediction", "p_movie")


def scoring_features(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Code scoring requests with the training dictionary (unseen and null
    values get 0); one secondary genre unless it is the text 'None'."""
    coded = FE.apply_encoding(requests, dictionary, SERVING_CATEGORICAL)
    return coded.select(
        "request_id", *[f + "_enc" for f in SERVING_CATEGORICAL], "release_year", "year_added",
        F.when(F.col("secondary_genre") == "None", F.lit(1)).otherwise(F.lit(2)).alias("num_genres"),
        F.lit(1).alias("num_countries"), FE.flag_ambiguous_expr().alias("ambiguous"))


def score_requests(model: PipelineModel, dictionary: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, predicted_type, p_movie, p_show, confidence, ambiguous)."""
    scored = model.transform(scoring_features(requests, dictionary))
    prob = M.vector_to_array("probability")
    predicted = F.when(F.col("prediction_code") == 0, F.lit(S.MOVIE)).otherwise(F.lit(S.SHOW))
    return scored.select("request_id", predicted.alias("predicted_type"), prob[0].alias("p_movie"),
                         prob[1].alias("p_show"), F.greatest(prob[0], prob[1]).alias("confidence"),
                         "ambiguous")
