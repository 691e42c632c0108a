"""Monitoring of deliveries, requests and stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators.catalog_sql import SERVING_TABLE_SQL
from reelframe.operators.columns import PARSE_DATES_SQL, parse_dates
from reelframe.operators.ranking import dense_positions

BANDS = 10
REQUEST_FEATURES = ("primary_genre", "secondary_genre", "primary_country", "rating", "release_year", "year_added")


def calibration_report(predictions: DataFrame, bands: int = BANDS) -> DataFrame:
    """(model, band, n, mean_p, movie_share): whether stored probabilities can
    be trusted, as predicted against actual share of movies.

    Band k of `bands` begins at (k - 1) / bands, which belongs to it; the last
    one ends with 1.  Null, NaN and impossible probabilities are left out.
    """
    usable = predictions.filter(F.col("p_movie").between(0, 1) & ~F.isnan("p_movie"))
    # Counted edges, since p * bands can round across one.
    band = sum([(F.col("p_movie") >= F.lit(k / bands)).cast("int") for k in range(1, bands)], F.lit(1))
    return usable.groupBy("model", band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p_movie").alias("mean_p"),
        F.avg((F.col("label") == S.MOVIE).cast("double")).alias("movie_share"))


def request_drift(requests: DataFrame, known: DataFrame, features=REQUEST_FEATURES) -> DataFrame:
    """(feature, n_null, n_unseen, shift): how requests differ from the rows a
    classifier learned from.

    n_unseen counts requests whose value no known row has.  shift is the total
    variation distance of the two value distributions: 0 for equal ones, 1 for
    disjoint ones, null if a side has no value.  Numbers compare as numbers.
    """
    def values(df: DataFrame, own: int) -> DataFrame:
        numbers = {n for n, kind in df.dtypes if kind != "string"}
        return (df.select(*[(F.col(f).cast("double") if f in numbers else F.col(f)).cast("string").alias(f) for f in features])
                .unpivot([], list(features), "feature", "value").groupBy("feature", "value")
                .agg(F.sum(F.lit(own)).alias("asked"), F.sum(F.lit(1 - own)).alias("learned")))

    counts = (values(requests, 1).unionByName(values(known, 0)).groupBy("feature", "value")
              .agg(F.sum("asked").alias("asked"), F.sum("learned").alias("learned")))
    given = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(~given, F.col("asked"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(given & (F.col("learned") == 0), F.col("asked"))), F.lit(0)).alias("n_unseen"),
        F.sum(F.when(given, F.col("asked"))).alias("all_asked"), F.sum(F.when(given, F.col("learned"))).alias("all_learned"))
    # One row per feature.
    shares = counts.filter(given).join(F.broadcast(totals), "feature").select("feature", F.abs(
        F.try_divide("asked", "all_asked") - F.try_divide("learned", "all_learned")).alias("apart"))
    shift = shares.groupBy("feature").agg((F.sum("apart") / 2).alias("shift"))
    every = requests.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (every.join(totals, "feature", "left").join(shift, "feature", "left")
            .select("feature", F.coalesce("n_null", F.lit(0)).alias("n_null"), F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"), "shift"))


def late_arrivals(raw: DataFrame, min_days: int = 180, before: int = 101, block: int = 100_000) -> DataFrame:
    """(row_id, date_added, expected_date, days_late) of lines that arrived at
    least min_days later than their date suggests.

    A line is expected to have the median date of the `before` dated lines
    delivered before it (the earlier of two middle ones).  Lines are numbered
    in delivery order and dealt into blocks; each block also gets the last
    lines of the one before, so no task has to see all of them.
    """
    dated = parse_dates(raw).filter(F.col("date_added").isNotNull()).select(S.ID, "date_added")
    place = dense_positions(dated.withColumn("_all", F.lit(0)), "_all", S.ID, "_place").select(S.ID, "_place")
    own = F.floor((F.col("_place") - 1) / block)
    last = (F.col("_place") - 1) % block >= block - before
    lines = dated.join(place, S.ID).withColumn("_own", own).withColumn(
        "_block", F.explode(F.when(last, F.array(own, own + 1)).otherwise(F.array(own))))
    nearest = Window.partitionBy("_block").orderBy("_place", "date_added").rowsBetween(-before, -1)
    dates = F.sort_array(F.collect_list("date_added").over(nearest))
    judged = lines.withColumn("expected_date", F.get(dates, F.floor((F.size(dates) - 1) / 2).cast("int")))
    late = F.date_diff("expected_date", "date_added")
    return (judged.filter((F.col("_block") == F.col("_own")) & (late >= min_days))
            .select(S.ID, "date_added", "expected_date", late.alias("days_late")))


# DuckDB statements of the same results, for tests.

CALIBRATION_REPORT_SQL = """
SELECT model, CAST(least(floor(p_movie::DECIMAL(20,17) * 10), 9) + 1 AS INT) AS band, count(*) AS n,
       avg(p_movie) AS mean_p, avg(CASE WHEN label = 'Movie' THEN 1.0 ELSE 0.0 END) AS movie_share
FROM type_predictions WHERE p_movie BETWEEN 0 AND 1 AND NOT isnan(p_movie) GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT row_id, CAST(date_added AS DATE) AS date_added FROM ({PARSE_DATES_SQL}) WHERE date_added IS NOT NULL),
e AS (SELECT row_id, date_added, list_sort(list(date_added) OVER (ORDER BY row_id ROWS BETWEEN 101 PRECEDING AND 1 PRECEDING)) AS l FROM d),
m AS (SELECT row_id, date_added, l[(len(l) + 1) // 2] AS expected_date FROM e)
SELECT row_id, date_added, expected_date, CAST(expected_date - date_added AS INT) AS days_late
FROM m WHERE expected_date - date_added >= 180
"""

REQUEST_DRIFT_SQL = f"""
WITH s AS (SELECT * FROM ({SERVING_TABLE_SQL}) WHERE release_year IS NOT NULL),
k AS (SELECT *, coalesce(list_filter(list_transform(string_split(listed_in, ','), lambda x: trim(x)), lambda x: x <> '')[2], 'None') AS secondary_genre FROM s),
v AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {c} AS value, {n} AS asked FROM {t}"
    for f in REQUEST_FEATURES for c in [f"CAST({f} AS DOUBLE)::VARCHAR" if "year" in f else f]
    for t, n in (("scoring_requests", 1), ("k", 0))) + """),
c AS (SELECT feature, value, sum(asked) AS a, sum(1 - asked) AS b FROM v GROUP BY ALL),
t AS (SELECT feature, sum(a) FILTER (value IS NOT NULL) AS na, sum(b) FILTER (value IS NOT NULL) AS nb FROM c GROUP BY feature)
SELECT feature, CAST(coalesce(sum(a) FILTER (value IS NULL), 0) AS BIGINT) AS n_null,
       CAST(coalesce(sum(a) FILTER (value IS NOT NULL AND b = 0), 0) AS BIGINT) AS n_unseen,
       sum(abs(a / na - b / nb)) FILTER (value IS NOT NULL) / 2 AS shift
FROM c JOIN t USING (feature) GROUP BY feature
"""
