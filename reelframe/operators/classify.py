"""Movie-versus-show classifiers on MLlib, and their evaluation.

Codes are used as ordered numbers (continuous features), as the feature
dictionaries assign them in sorted order; maxBins is raised to cover the
largest dictionary so every code boundary is a split candidate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import features as FE
from reelframe.operators.metrics import classification_metrics

# How MLlib schedules tree growth: more memory per pass lets it grow more
# nodes per pass over the data.  Node ids aren't cached: that would store a
# number for each row and tree, again on every level.
TREE_EXECUTION = {"maxMemoryInMB": 1024, "cacheNodeIds": False}


def max_bins_for(dictionary: DataFrame | None, floor: int = 32) -> int:
    """Enough bins for the largest feature dictionary, so that every code
    stays a split candidate."""
    if dictionary is None:
        return floor
    largest = dictionary.groupBy("feature").count().agg(F.max("count")).first()[0] or 0
    return int(max(floor, largest + 1))


# Training rows per partition, and the fewest partitions a fit runs on.
ROWS_PER_PARTITION = 200_000
MIN_PARTITIONS = 8


def training_layout(df: DataFrame) -> DataFrame:
    """Lay training rows out by a hash of row_id (and copy) into a partition count set
    by the data size, sorted inside each partition.

    MLlib draws bootstrap samples per partition, so a fixed layout makes a
    seeded fit independent of how the input happened to be partitioned; the
    count also keeps small inputs (which adaptive execution coalesces into
    one or two partitions) spread over the cores.
    """
    n = df.count()
    parts = max(MIN_PARTITIONS, -(-n // ROWS_PER_PARTITION))
    order = [c for c in (S.ID, "copy") if c in df.columns]
    return df.repartition(parts, *order).sortWithinPartitions(*order)


def _assembler(cols) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep")


def _decode(pred_col: str = "prediction_code") -> F.Column:
    return F.when(F.col(pred_col) == 0, F.lit(S.MOVIE)).when(F.col(pred_col) == 1, F.lit(S.SHOW))


def _predictions(model: PipelineModel, rows: DataFrame, name: str | None = None) -> DataFrame:
    out = model.transform(rows)
    prob = vector_to_array("probability")
    cols = [S.ID, "label", _decode().alias("prediction"), prob[0].alias("p_movie")]
    if name is not None:
        cols.insert(0, F.lit(name).alias("model"))
    return out.select(*cols)


def train_logistic(train: DataFrame, cols, max_iter: int = 1000) -> PipelineModel:
    """L2 logistic regression with C = 1: MLlib minimises the mean loss plus
    regParam/2 |w|^2, so regParam = 1/n gives sum of losses + |w|^2/2.
    Features should already be standardised (standard_scale)."""
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label_code", predictionCol="prediction_code",
                            maxIter=max_iter, regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=1e-10, family="binomial")
    return Pipeline(stages=[_assembler(cols), lr]).fit(training_layout(train))


def logistic_coefficients(model: PipelineModel, cols) -> DataFrame:
    """(term, coefficient): the intercept and one coefficient per feature."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(c, float(v)) for c, v in zip(cols, lr.coefficients)]
    return SparkSession.getActiveSession().createDataFrame(rows, "term string, coefficient double")


def train_tree(train: DataFrame, cols, depth: int = 8, seed: int = 42, max_bins: int = 32) -> PipelineModel:
    """Gini decision tree of at most `depth` levels."""
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="label_code",
                                predictionCol="prediction_code", maxDepth=depth, impurity="gini",
                                seed=seed, maxBins=max_bins, **TREE_EXECUTION)
    return Pipeline(stages=[_assembler(cols), dt]).fit(training_layout(train))


def train_forest(train: DataFrame, cols, trees: int = 200, depth: int = 10, seed: int = 42,
                 max_bins: int = 32, weight_col: str | None = None) -> PipelineModel:
    """Bagged forest: each tree on a bootstrap sample, two features tried
    per split, Gini impurity."""
    params = dict(featuresCol="features", labelCol="label_code", predictionCol="prediction_code",
                  numTrees=trees, maxDepth=depth, impurity="gini", seed=seed, maxBins=max_bins,
                  featureSubsetStrategy="2", bootstrap=True, subsamplingRate=1.0, **TREE_EXECUTION)
    if weight_col:
        params["weightCol"] = weight_col
    rf = RandomForestClassifier(**params)
    return Pipeline(stages=[_assembler(cols), rf]).fit(training_layout(train))


def predict(model: PipelineModel, rows: DataFrame, name: str | None = None) -> DataFrame:
    """(model?, row_id, label, prediction, p_movie)."""
    return _predictions(model, rows, name)


def compare_models(train: DataFrame, test: DataFrame, cols, max_bins: int = 32, seed: int = 42,
                   forest=(200, 10), tree_depth: int = 8) -> tuple[DataFrame, dict, DataFrame]:
    """Fit logistic regression (on standardised features), tree and forest
    on one split; rank by test accuracy (ties by model name).

    Returns (ranking, fitted models, test predictions of every model)."""
    scale = FE.fit_standard_scale(train, cols)
    lr = train_logistic(FE.apply_standard_scale(train, scale), cols)
    dt = train_tree(train, cols, tree_depth, seed, max_bins)
    rf = train_forest(train, cols, forest[0], forest[1], seed, max_bins)
    preds = (predict(lr, FE.apply_standard_scale(test, scale), "logistic")
             .unionByName(predict(dt, test, "tree"))
             .unionByName(predict(rf, test, "forest")))
    metrics = classification_metrics(preds)
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), F.col("model").asc()))
    ranking = metrics.select("model", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                             rank.cast("int").alias("rank")).withColumn("best", F.col("rank") == 1)
    return ranking, {"logistic": lr, "tree": dt, "forest": rf, "scale": scale}, preds


def feature_importance(model: PipelineModel, cols, leaky=FE.LEAKY) -> DataFrame:
    """Forest impurity importances (normalised to sum 1), ranked, with the
    named leaky features marked."""
    spark = SparkSession.getActiveSession()
    imp = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame([(c, float(v)) for c, v in zip(cols, imp)], "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    return df.select("feature", "importance", rank.cast("int").alias("rank"),
                     F.col("feature").isin(*leaky).alias("leaky"))


def leakage_analysis(full_ranking: DataFrame, fair_ranking: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Best 'full' against best 'fair' accuracy: drop, relative drop and
    whether the drop exceeds the threshold."""
    full = full_ranking.filter(F.col("rank") == 1).select(
        F.col("model").alias("best_full_model"), F.col("accuracy").alias("best_full_accuracy"))
    fair = fair_ranking.filter(F.col("rank") == 1).select(
        F.struct(F.col("model").alias("m"), F.col("accuracy").alias("a"))).scalar()
    both = full.select("*", fair.getField("m").alias("best_fair_model"),
                       fair.getField("a").alias("best_fair_accuracy"))
    drop = F.col("best_full_accuracy") - F.col("best_fair_accuracy")
    return both.select("best_full_model", "best_full_accuracy", "best_fair_model", "best_fair_accuracy",
                       drop.alias("drop"), F.try_divide(drop, F.col("best_full_accuracy")).alias("relative_drop"),
                       (drop > threshold).alias("leakage"))
