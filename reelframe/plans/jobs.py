"""End-to-end batch jobs.

Each job reads a folder of tables, writes its result tables into the
folder's workspace (every table replaced whole by a new committed version)
and returns its headline table.  Jobs after cleaning get the clean catalog
through the saved clean stage, so they never repeat the cleaning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import classify as M
from reelframe.operators import clean as CL
from reelframe.operators import explore as E
from reelframe.operators import features as FE
from reelframe.operators import profile as P
from reelframe.operators import similarity as R
from reelframe.operators import trend as T
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL
from reelframe.operators.metrics import classification_metrics
from reelframe.plans import classifier as CF
from reelframe.plans import queries as Q
from reelframe.plans.catalog import CLEAN_LAYOUT
from reelframe.session import workspace
from reelframe.sources import store

LOG = logging.getLogger(__name__)


def _out(spark: SparkSession, tables_dir: str, job: str) -> str:
    return workspace(spark, tables_dir, "jobs", job)


def _save_and_read(spark, tables: dict[str, DataFrame], base: str, headline: str) -> DataFrame:
    store.save_tables(tables, base)
    return store.load(spark, f"{base}/{headline}")


def clean_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the raw catalog, write the clean catalog (replacing any
    earlier copy for readers), and write the profile and cleaning audit."""
    raw = Q.raw_catalog(spark, tables_dir)
    clean_base = workspace(spark, tables_dir, CLEAN_LAYOUT)
    store.save(CL.clean_catalog(raw), clean_base)
    clean = store.load(spark, clean_base)
    store.save_tables({
        "profile": P.table_profile(raw),
        "null_counts": P.null_counts(raw),
        "placeholder_counts": P.placeholder_counts(raw),
        "duplicate_counts": P.duplicate_counts(raw),
        "cleaning_audit": P.cleaning_audit(raw, clean),
        "validation_issues": P.catalog_validation_report(raw),
    }, _out(spark, tables_dir, "clean_catalog"))
    return clean


def eda_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory tables over the clean catalog and a one-row summary."""
    clean = Q.clean(spark, tables_dir)
    return _save_and_read(spark, {
        "type_mix": E.type_mix(clean),
        "top_countries": E.top_countries(clean, 10),
        "top_genres": E.top_genres(clean, 10),
        "top_ratings": E.top_ratings(clean, 10),
        "additions_per_year": E.additions_per_year(clean, 2008),
        "releases_per_year": E.releases_per_year(clean, 1990, None),
        "describe_numeric": P.describe_numeric(clean),
        "table_profile": P.table_profile(clean),
        "summary": E.eda_summary(clean),
    }, _out(spark, tables_dir, "eda_report"), "summary")


def trend_forecast(series: DataFrame) -> DataFrame:
    return T.forecast_trend(series, 2022, 5, name="predicted_title_count")


def trend_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release trend 2000-2021: growth, peak, holdout check, the year by type
    pivot, and a straight-line forecast for 2022-2026."""
    clean = Q.clean(spark, tables_dir)
    series = T.yearly_series(clean, 2000, 2021)
    growth = T.yoy_growth(series)
    return _save_and_read(spark, {
        "series": growth,
        "type_pivot": E.release_type_pivot(clean),
        "growth_summary": T.growth_summary(growth),
        "peak_year": T.peak_year(series),
        "backtest": T.backtest_trend(T.time_holdout(series)),
        "forecast": trend_forecast(series),
    }, _out(spark, tables_dir, "trend_forecast"), "forecast")


def recommendation_report_job(spark: SparkSession, tables_dir: str, n: int = 5,
                              penalty: float = 0.02) -> DataFrame:
    """Choose seeds per list, recommend n diverse titles per seed, and score
    each seed's list and the whole run."""
    clean = Q.clean(spark, tables_dir)
    base = CL.fill_defaults(clean)
    chosen = R.select_seeds(Q.seed_requests(spark, tables_dir), clean)
    keys = ["list_id", "seed_rank"]
    resolved = R.resolve_seeds(chosen.select(*keys, "title"), base, key="list_id").select(*keys, S.ID)
    weights = Q.similarity_model(spark, tables_dir, base, "diverse")[1]
    recs = R.recommend_diverse(weights, resolved, base, n, penalty, keys)
    metrics = R.evaluate_recommendations(recs, resolved, base, keys)
    rows = metrics.join(chosen, keys).select(
        *keys, F.col("title").alias("seed_title"), "sampled", "mean_similarity", "mean_overlap",
        "same_type_share", "diversity")
    out = _out(spark, tables_dir, "recommendation_report")
    store.save_tables({"chosen_seeds": chosen, "recommendations": recs}, out)
    saved = _save_and_read(spark, {"seed_metrics": rows}, out, "seed_metrics")
    store.save_tables({"quality": R.recommendation_quality(saved)}, out)
    return saved


def business_insight_rows(clean: DataFrame) -> DataFrame:
    """(topic, metric, label, value) figures behind the business summary."""
    spark = clean.sparkSession
    n = clean.select(F.count(F.lit(1))).scalar()
    countries = E.top_countries(clean, 2)
    rating = E.top_ratings(clean, 1)
    forecast = T.forecast_trend(T.yearly_series(clean, 2000, 2021), 2025, 1).select("predicted_count").scalar()
    movies = clean.select(F.count_if(F.col("type") == S.MOVIE)).scalar()
    director = clean.select(F.count_if(F.col("director") == S.UNKNOWN)).scalar()
    country = clean.select(F.count_if(F.col("country") == S.UNKNOWN)).scalar()
    one = spark.range(1)

    def row(topic, metric, label, value):
        return one.select(F.lit(topic).alias("topic"), F.lit(metric).alias("metric"),
                          (label if isinstance(label, F.Column) else F.lit(label)).cast("string").alias("label"),
                          value.cast("double").alias("value"))

    rows = [
        row("content_mix", "movie_pct", None, F.try_divide(movies * 100.0, n)),
        countries.filter(F.col("rank") == 1).select(F.lit("markets").alias("topic"), F.lit("top_country_1").alias("metric"),
                                                    F.col("country").alias("label"), F.col("n").cast("double").alias("value")),
        countries.filter(F.col("rank") == 2).select(F.lit("markets").alias("topic"), F.lit("top_country_2").alias("metric"),
                                                    F.col("country").alias("label"), F.col("n").cast("double").alias("value")),
        row("growth", "forecast_titles", "2025", forecast),
        rating.select(F.lit("ratings").alias("topic"), F.lit("top_rating").alias("metric"),
                      F.col("rating").alias("label"), F.col("n").cast("double").alias("value")),
        row("data_quality", "missing_director_pct", None, F.try_divide(director * 100.0, n)),
        row("data_quality", "missing_country_pct", None, F.try_divide(country * 100.0, n)),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def business_classifier_accuracy(clean: DataFrame, trees: int = 150, depth: int = 8) -> DataFrame:
    """Test accuracy of the business-preset forest on a plain 80/20 split."""
    data = CF.batch_split(clean, stratify=False)
    model = M.train_forest(data.train, FE.BUSINESS, trees, depth, 42, M.max_bins_for(data.dictionary))
    return classification_metrics(M.predict(model, data.test, "forest")).select(
        F.lit("business").alias("preset"), "model", "n", "accuracy")


def business_insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business figures plus the business classifier's accuracy beside them."""
    clean = Q.clean(spark, tables_dir)
    return _save_and_read(spark, {
        "classifier_accuracy": business_classifier_accuracy(clean),
        "insights": business_insight_rows(clean),
    }, _out(spark, tables_dir, "business_insights"), "insights")


def type_classifier_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare logistic regression, tree and forest on 'full' and 'fair'."""
    out = _out(spark, tables_dir, "type_classifier_report")
    CF.type_classifier_report(Q.clean(spark, tables_dir), out)
    return store.load(spark, f"{out}/model_comparison")


def type_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every title with the best classifier that type_classifier_report_job
    saved (which runs first if it never has), and mark recorded types that it
    contradicts."""
    base = f"{_out(spark, tables_dir, 'type_classifier_report')}/best_classifier"
    if store.latest(spark, base) is None:
        type_classifier_report_job(spark, tables_dir)
    return CF.type_audit(Q.clean(spark, tables_dir), store.latest(spark, base))


def serving_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard's serving table and return it."""
    base = _out(spark, tables_dir, "serving_table")
    store.save(Q.serving(spark, tables_dir), base)
    return store.load(spark, base)


def catalog_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows cleaning would drop, fill or fail to parse."""
    base = _out(spark, tables_dir, "validation_issues")
    store.save(P.catalog_validation_report(Q.raw_catalog(spark, tables_dir)), base)
    return store.load(spark, base)


def trend_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast three years past the last for all titles and per type, and
    write each segment's history with its forecast as one series."""
    series = Q.segment_series(spark, tables_dir)
    forecast = T.forecast_past_last(series, ["segment"])
    return _save_and_read(spark, {
        "history_with_forecast": T.history_with_forecast(series, forecast, ["segment"]),
        "forecast": forecast,
    }, _out(spark, tables_dir, "trend_by_type"), "forecast")


TASKS = {
    1: ("clean_catalog_job", clean_catalog_job),
    2: ("eda_report_job", eda_report_job),
    3: ("recommendation_report_job", recommendation_report_job),
    4: ("trend_forecast_job", trend_forecast_job),
    5: ("type_classifier_report_job", type_classifier_report_job),
    6: ("business_insights_job", business_insights_job),
}


def run_all_tasks(spark: SparkSession, tables_dir: str, tasks=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Run the requested tasks in order, recording success or failure of
    each; a failure does not stop later tasks, and unknown numbers are
    skipped."""
    results = []
    for number in tasks:
        if number not in TASKS:
            continue
        name, job = TASKS[number]
        try:
            job(spark, tables_dir).count()
            ok = True
        except Exception:  # a failed task is recorded, and the next one runs
            LOG.exception("task %d (%s) failed", number, name)
            ok = False
        results.append((len(results) + 1, number, name, ok))
    return spark.createDataFrame(results, "position int, task int, name string, ok boolean")


# DuckDB statement of the business insight rows, for tests.

BUSINESS_INSIGHTS_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
n AS (SELECT count(*) AS n FROM clean),
c AS (SELECT country, count(*) AS k,
             row_number() OVER (ORDER BY count(*) DESC, country) AS r
      FROM clean WHERE country IS NOT NULL AND country <> 'Unknown' GROUP BY country),
rt AS (SELECT rating, count(*) AS k FROM clean WHERE rating IS NOT NULL GROUP BY rating
       ORDER BY k DESC, rating LIMIT 1),
s AS (SELECT release_year, count(*) AS k FROM clean WHERE release_year BETWEEN 2000 AND 2021
      GROUP BY release_year),
fit AS (SELECT regr_slope(k, release_year) AS b, regr_intercept(k, release_year) AS a,
               count(DISTINCT release_year) AS years FROM s)
SELECT 'content_mix' AS topic, 'movie_pct' AS metric, NULL AS label,
       100.0 * (SELECT count(*) FROM clean WHERE type = 'Movie') / (SELECT n FROM n) AS value
UNION ALL SELECT 'markets', 'top_country_1', country, k::DOUBLE FROM c WHERE r = 1
UNION ALL SELECT 'markets', 'top_country_2', country, k::DOUBLE FROM c WHERE r = 2
UNION ALL SELECT 'growth', 'forecast_titles', '2025',
       CASE WHEN years >= 2 THEN round_even(greatest(a + b * 2025, 0), 0) END FROM fit
UNION ALL SELECT 'ratings', 'top_rating', rating, k::DOUBLE FROM rt
UNION ALL SELECT 'data_quality', 'missing_director_pct', NULL,
       100.0 * (SELECT count(*) FROM clean WHERE director = 'Unknown') / (SELECT n FROM n)
UNION ALL SELECT 'data_quality', 'missing_country_pct', NULL,
       100.0 * (SELECT count(*) FROM clean WHERE country = 'Unknown') / (SELECT n FROM n)
"""
