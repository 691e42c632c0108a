"""Ready-made reports over a folder of catalog tables.

Each function takes a session and the folder holding the Parquet tables
(catalog_raw, seed_lists, scoring_requests, type_predictions, stop_terms)
and returns a lazy DataFrame.  Reports over the clean catalog reuse the
copy saved in the folder's workspace (see `reelframe.session.workspace`),
building it on first use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import classify as M
from reelframe.operators import clean as CL
from reelframe.operators import columns as C
from reelframe.operators import explore as E
from reelframe.operators import features as FE
from reelframe.operators import market as MK
from reelframe.operators import monitor as MN
from reelframe.operators import profile as P
from reelframe.operators import similarity as R
from reelframe.plans import classifier as CF
from reelframe.plans.catalog import CLEAN_LAYOUT, load_or_clean
from reelframe.session import workspace
from reelframe.sources import store
from reelframe.sources.tables import read_raw_catalog, read_table


def raw_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_catalog(spark, tables_dir)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalog of the folder, saved once and reused."""
    return load_or_clean(spark, raw_catalog(spark, tables_dir),
                         workspace(spark, tables_dir, CLEAN_LAYOUT))


def serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.serving_table(clean(spark, tables_dir))


# --- cleaning -------------------------------------------------------------

def load_or_clean_catalog(spark, tables_dir):
    return clean(spark, tables_dir)


def drop_exact_duplicates(spark, tables_dir):
    return CL.drop_exact_duplicates(raw_catalog(spark, tables_dir))


def trim_strings(spark, tables_dir):
    return CL.trim_strings(raw_catalog(spark, tables_dir))


def replace_placeholders(spark, tables_dir):
    return CL.replace_placeholders(raw_catalog(spark, tables_dir)).select(S.ID, "director", "country")


def fill_defaults(spark, tables_dir):
    return CL.fill_defaults(raw_catalog(spark, tables_dir)).select(
        S.ID, "director", "country", "rating", "listed_in", "cast", "description")


def drop_missing_titles(spark, tables_dir):
    return CL.drop_missing(raw_catalog(spark, tables_dir), ["title"])


def impute_median(spark, tables_dir):
    return CL.impute_median(clean(spark, tables_dir)).select(S.ID, "duration_value", "year_added")


def slice_catalog(spark, tables_dir):
    return CL.slice_catalog(clean(spark, tables_dir))


def serving_table(spark, tables_dir):
    return serving(spark, tables_dir)


# --- derived columns ------------------------------------------------------

def parse_dates(spark, tables_dir):
    return C.parse_dates(raw_catalog(spark, tables_dir))


def split_duration(spark, tables_dir):
    return C.split_duration(raw_catalog(spark, tables_dir))


def extract_number(spark, tables_dir):
    return C.extract_number(raw_catalog(spark, tables_dir))


def split_tags(spark, tables_dir):
    return C.split_tags(raw_catalog(spark, tables_dir))


def explode_tags(spark, tables_dir):
    return C.explode_tags(clean(spark, tables_dir))


def primary_values(spark, tables_dir):
    return C.primary_values(clean(spark, tables_dir))


def tag_features(spark, tables_dir):
    return C.tag_features(serving(spark, tables_dir))


def known_flag(spark, tables_dir):
    return C.known_flag(clean(spark, tables_dir))


def content_text(spark, tables_dir):
    return C.content_text(serving(spark, tables_dir))


def normalize_text(spark, tables_dir):
    return C.normalize_text(C.content_text(serving(spark, tables_dir)))


# --- profiling ------------------------------------------------------------

def table_profile(spark, tables_dir):
    return P.table_profile(raw_catalog(spark, tables_dir))


def null_counts(spark, tables_dir):
    return P.null_counts(raw_catalog(spark, tables_dir))


def placeholder_counts(spark, tables_dir):
    return P.placeholder_counts(raw_catalog(spark, tables_dir))


def duplicate_counts(spark, tables_dir):
    return P.duplicate_counts(raw_catalog(spark, tables_dir))


def describe_numeric(spark, tables_dir):
    return P.describe_numeric(clean(spark, tables_dir))


def missing_rates(spark, tables_dir):
    return P.missing_rates(clean(spark, tables_dir))


def cleaning_audit(spark, tables_dir):
    return P.cleaning_audit(raw_catalog(spark, tables_dir), clean(spark, tables_dir))


def approx_distinct_counts(spark, tables_dir):
    return P.approx_distinct_counts(clean(spark, tables_dir))


def approx_duration_quantiles(spark, tables_dir):
    return P.approx_duration_quantiles(clean(spark, tables_dir))


def catalog_validation_report(spark, tables_dir):
    return P.catalog_validation_report(raw_catalog(spark, tables_dir))


# --- exploration ----------------------------------------------------------

def type_mix(spark, tables_dir):
    return E.type_mix(clean(spark, tables_dir))


def additions_per_year(spark, tables_dir):
    return E.additions_per_year(clean(spark, tables_dir)).select(
        F.col("year_added").cast("int"), "n")


def releases_per_year(spark, tables_dir):
    return E.releases_per_year(clean(spark, tables_dir))


def rating_by_type(spark, tables_dir):
    return E.rating_by_type(serving(spark, tables_dir))


def additions_by_type(spark, tables_dir):
    return E.additions_by_type(serving(spark, tables_dir))


def releases_by_type(spark, tables_dir):
    return E.releases_by_type(serving(spark, tables_dir))


def release_type_pivot(spark, tables_dir):
    return E.release_type_pivot(clean(spark, tables_dir))


def duration_histogram(spark, tables_dir):
    return E.duration_histogram(serving(spark, tables_dir))


def overview_kpis(spark, tables_dir):
    return E.overview_kpis(serving(spark, tables_dir))


def director_known_rate_by_type(spark, tables_dir):
    return E.director_known_rate_by_type(serving(spark, tables_dir))


def distinct_values(spark, tables_dir):
    srv = serving(spark, tables_dir)
    return E.distinct_values(srv.select("*", *[v.alias(k) for k, v in C.tag_feature_columns().items()]))


def eda_summary(spark, tables_dir):
    return E.eda_summary(clean(spark, tables_dir))


def business_kpis(spark, tables_dir):
    return E.business_kpis(serving(spark, tables_dir))


def top_countries(spark, tables_dir):
    return E.top_countries(clean(spark, tables_dir))


def top_genres(spark, tables_dir):
    return E.top_genres(clean(spark, tables_dir))


def top_ratings(spark, tables_dir):
    return E.top_ratings(clean(spark, tables_dir))


def top_primary_values(spark, tables_dir):
    return E.top_primary_values(serving(spark, tables_dir))


# --- trend ----------------------------------------------------------------


# --- recommendation -------------------------------------------------------


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_terms").select("term").filter(F.col("term").isNotNull())


# Bump when tokenisation or weighting changes, so saved weights are rebuilt.
WEIGHTS_LAYOUT = "weights-v5"


def similarity_model(spark: SparkSession, tables_dir: str, base: DataFrame, base_name: str,
                     max_terms: int = 5000):
    """(vocabulary, title vectors) over a base table, built once for each version
    of the clean catalog and of the stop list, and saved in the folder's
    workspace; later reports read the saved ones."""
    stops = stop_words(spark, tables_dir)
    clean(spark, tables_dir)
    version = store.latest(spark, workspace(spark, tables_dir, CLEAN_LAYOUT)).rsplit("/", 1)[-1]
    n, mark = stops.distinct().agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("term"))).first()
    root = workspace(spark, tables_dir, WEIGHTS_LAYOUT, f"{base_name}-{max_terms}", f"{version}-{n}-{mark or 0}")
    vocab = store.load(spark, f"{root}/vocabulary")
    weights = store.load(spark, f"{root}/weights")
    if vocab is None or weights is None:
        store.save(R.build_vocabulary(R.term_counts(base, stops), max_terms), f"{root}/vocabulary")
        vocab = store.load(spark, f"{root}/vocabulary")
        store.save(R.unscaled_vectors(base, vocab), f"{root}/weights")
        weights = store.load(spark, f"{root}/weights")
    return vocab, R.unit_length(weights)


def diverse_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalog with defaults filled: the base of the batch
    recommendation report."""
    return CL.fill_defaults(clean(spark, tables_dir))


def seed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seed_lists")


def build_vocabulary(spark, tables_dir):
    return similarity_model(spark, tables_dir, serving(spark, tables_dir), "serving")[0]


def tfidf_weights(spark, tables_dir):
    return R.postings(similarity_model(spark, tables_dir, serving(spark, tables_dir), "serving")[1])


def resolve_seeds(spark, tables_dir):
    return R.resolve_seeds(seed_requests(spark, tables_dir), clean(spark, tables_dir)).select(
        "seed_id", "list_id", "title", S.ID)


def _served_seeds(spark, tables_dir):
    base = serving(spark, tables_dir)
    seeds = R.resolve_seeds(seed_requests(spark, tables_dir), base).select("seed_id", S.ID)
    return base, seeds, similarity_model(spark, tables_dir, base, "serving")[1]


def seed_cosine_scores(spark, tables_dir):
    base, seeds, weights = _served_seeds(spark, tables_dir)
    return R.seed_cosine_scores(weights, seeds)


def genre_overlap(spark, tables_dir):
    base, seeds, weights = _served_seeds(spark, tables_dir)
    pairs = R.seed_cosine_scores(weights, seeds, genres=True)
    return R.genre_overlap(pairs.drop("score"), base, seeds=seeds).select("seed_id", S.ID, "overlap")


def recommend_for_title(spark, tables_dir, n: int = 8, weights: DataFrame | None = None):
    """The n most similar titles per resolved seed, from the given term weights
    or else the folder's."""
    base, seeds, own = _served_seeds(spark, tables_dir)
    weights = own if weights is None else weights
    recs = R.recommend_similar(weights, seeds, base, n)
    details = base.select(S.ID, "title", "type", "listed_in", "release_year", "country", "director")
    return recs.join(details, S.ID).select(
        "seed_id", "rank", S.ID, "title", "type", "listed_in", "release_year", "country", "director",
        R.round_half_even("score", 3).alias("similarity"))


def enrich_recommendations(spark, tables_dir):
    recs = recommend_for_title(spark, tables_dir).select("seed_id", "rank", S.ID, "similarity")
    return R.enrich_recommendations(recs, serving(spark, tables_dir))


def _diverse(spark, tables_dir, n: int = 5, penalty: float = 0.02):
    base = diverse_base(spark, tables_dir)
    seeds = R.resolve_seeds(seed_requests(spark, tables_dir), base).select("seed_id", S.ID)
    weights = similarity_model(spark, tables_dir, base, "diverse")[1]
    return base, seeds, R.recommend_diverse(weights, seeds, base, n, penalty)


def recommend_diverse(spark, tables_dir):
    return _diverse(spark, tables_dir)[2]


def evaluate_recommendations(spark, tables_dir):
    base, seeds, recs = _diverse(spark, tables_dir)
    return R.evaluate_recommendations(recs, seeds, base)


def recommendation_quality(spark, tables_dir):
    return R.recommendation_quality(evaluate_recommendations(spark, tables_dir))


def select_seeds(spark, tables_dir):
    return R.select_seeds(seed_requests(spark, tables_dir), clean(spark, tables_dir))


def sample_titles(spark, tables_dir, n: int = 25, seed: int = 42):
    return R.sample_rows(clean(spark, tables_dir), n, seed)


# --- features, metrics and models -----------------------------------------



def _serving_coded(spark, tables_dir):
    return FE.encode_features(FE.serving_features(serving(spark, tables_dir)), CF.SERVING_CATEGORICAL)


def label_encode(spark, tables_dir):
    return _serving_coded(spark, tables_dir)[1]


def apply_encoding(spark, tables_dir):
    dictionary = label_encode(spark, tables_dir)
    requests = read_table(spark, tables_dir, "scoring_requests")
    return FE.apply_encoding(requests, dictionary, CF.SERVING_CATEGORICAL).select(
        "request_id", *[f + "_enc" for f in CF.SERVING_CATEGORICAL])


def prepare_features(spark, tables_dir):
    return FE.prepare_features(clean(spark, tables_dir), "full")


def train_test_split(spark, tables_dir):
    return FE.train_test_split(prepare_features(spark, tables_dir))


def standard_scale(spark, tables_dir):
    data = CF.batch_split(clean(spark, tables_dir))
    params = FE.fit_standard_scale(data.train, FE.FULL)
    return FE.apply_standard_scale(data.coded.select(S.ID, *FE.FULL), params)


def _batch_train_labels(spark, tables_dir):
    return CF.batch_split(clean(spark, tables_dir)).train.select(S.ID, "label")


def oversample_minority(spark, tables_dir):
    return FE.oversample_minority(_batch_train_labels(spark, tables_dir))


def balanced_class_weights(spark, tables_dir):
    return FE.balanced_class_weights(_batch_train_labels(spark, tables_dir))


def class_balance_report(spark, tables_dir):
    data = CF.make_split(FE.serving_features(serving(spark, tables_dir)), CF.SERVING_CATEGORICAL)
    draws = FE.oversample_minority(data.train.select(S.ID, "label"))
    return FE.class_balance_report(data.split, draws)


def flag_ambiguous(spark, tables_dir):
    return FE.flag_ambiguous(read_table(spark, tables_dir, "scoring_requests"))


def _stored_predictions(spark, tables_dir):
    return read_table(spark, tables_dir, "type_predictions")


def train_logistic(spark, tables_dir):
    data = CF.batch_split(clean(spark, tables_dir))
    params = FE.fit_standard_scale(data.train, FE.FULL)
    model = M.train_logistic(FE.apply_standard_scale(data.train, params), FE.FULL)
    return M.logistic_coefficients(model, FE.FULL)


def train_tree(spark, tables_dir):
    data = CF.batch_split(clean(spark, tables_dir))
    model = M.train_tree(data.train, FE.FULL, 8, 42, M.max_bins_for(data.dictionary))
    return M.predict(model, data.test).select(S.ID, "prediction", "p_movie")


def train_forest(spark, tables_dir, trees: int = 200, depth: int = 10):
    data = CF.batch_split(clean(spark, tables_dir))
    model = M.train_forest(data.train, FE.FULL, trees, depth, 42, M.max_bins_for(data.dictionary))
    return M.predict(model, data.test).select(S.ID, "prediction", "p_movie")


def compare_models(spark, tables_dir, preset: str = "fair"):
    data = CF.batch_split(clean(spark, tables_dir))
    return M.compare_models(data.train, data.test, FE.PRESETS[preset], M.max_bins_for(data.dictionary))[0]


def feature_importance(spark, tables_dir):
    data = CF.batch_split(clean(spark, tables_dir))
    model = M.train_forest(data.train, FE.FULL, 200, 10, 42, M.max_bins_for(data.dictionary))
    return M.feature_importance(model, FE.FULL)


def leakage_analysis(spark, tables_dir):
    cmp = CF.compare_presets(clean(spark, tables_dir))
    return M.leakage_analysis(cmp.rankings["full"], cmp.rankings["fair"])


def _balanced_base(spark, tables_dir):
    return workspace(spark, tables_dir, "balanced_classifier")


def similar_title_pairs(spark, tables_dir, min_score: float = 0.8):
    weights = similarity_model(spark, tables_dir, serving(spark, tables_dir), "serving")[1]
    return R.similar_pairs(weights, min_score)


def near_duplicate_groups(spark, tables_dir):
    return P.near_duplicate_groups(clean(spark, tables_dir))


def identical_content_groups(spark, tables_dir):
    return P.identical_content_groups(normalize_text(spark, tables_dir))


def rating_genre_conflicts(spark, tables_dir):
    return P.rating_genre_conflicts(clean(spark, tables_dir))


# --- monitoring and market reports ------------------------------------------

def calibration_report(spark, tables_dir):
    return MN.calibration_report(_stored_predictions(spark, tables_dir))


def request_drift_report(spark, tables_dir):
    return MN.request_drift(read_table(spark, tables_dir, "scoring_requests"), FE.serving_features(serving(spark, tables_dir)))


def late_arrivals(spark, tables_dir):
    return MN.late_arrivals(raw_catalog(spark, tables_dir))


def _reported(spark, tables_dir, name: str, report: DataFrame) -> DataFrame:
    """Save a report as a table of the folder's workspace and read it back."""
    base = workspace(spark, tables_dir, "reports", name)
    store.save(report, base)
    return store.load(spark, base)


def market_report_job(spark, tables_dir):
    return _reported(spark, tables_dir, "market", MK.market_report(clean(spark, tables_dir)))


def metadata_suggestions_job(spark, tables_dir):
    return _reported(spark, tables_dir, "metadata_suggestions", MK.metadata_suggestions(clean(spark, tables_dir)))


def cross_validation_job(spark, tables_dir):
    """Cross-validate the three classifiers, and save each row's predictions and
    each model's mean accuracy beside the accuracies per fold."""
    rows = FE.prepare_features(clean(spark, tables_dir), "fair")
    base = workspace(spark, tables_dir, "cross_validation")
    dictionary = FE.label_encode(FE.catalog_features(clean(spark, tables_dir)), CF.BATCH_CATEGORICAL)
    store.save(CF.cross_validate(rows, dictionary, FE.PRESETS["fair"]), f"{base}/predictions")
    right = (F.col("prediction") == F.col("label")).cast("double")
    folds = store.load(spark, f"{base}/predictions").groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.coalesce(right, F.lit(0.0))).alias("accuracy"))
    store.save(folds, f"{base}/folds")
    folds = store.load(spark, f"{base}/folds")
    store.save(folds.groupBy("model").agg(F.avg("accuracy").alias("mean_accuracy")), f"{base}/means")
    return folds
