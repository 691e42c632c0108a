"""Exploratory and business aggregates over the clean or serving catalog.

All are hash aggregates (partial on each task, final after one shuffle of
the small partial results) plus, for reports, a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.functions import round_half_even
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL, SERVING_TABLE_SQL
from reelframe.operators.ranking import dense_positions, top_k


def _rows():
    """count(*) as a column."""
    return F.count(F.lit(1))


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(_rows().alias("n"))


def type_mix(df: DataFrame, col: str = "type") -> DataFrame:
    """Count per non-null type and its percent of all rows (nulls included)."""
    total = df.select(_rows()).scalar()
    counts = _count_by(df.filter(F.col(col).isNotNull()), col)
    return counts.select(col, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def additions_per_year(df: DataFrame, since: int = 2008) -> DataFrame:
    """Titles per year added, from `since` on; null years left out."""
    return _count_by(df.filter(F.col("year_added") >= since), "year_added")


def releases_per_year(df: DataFrame, lo: int | None = 1990, hi: int | None = None) -> DataFrame:
    """Titles per release year in [lo, hi]; null years left out."""
    cond = F.col("release_year").isNotNull()
    if lo is not None:
        cond = cond & (F.col("release_year") >= lo)
    if hi is not None:
        cond = cond & (F.col("release_year") <= hi)
    return _count_by(df.filter(cond), "release_year")


def rating_by_type(df: DataFrame) -> DataFrame:
    """Counts per observed (rating, type)."""
    return _count_by(df, "rating", "type")


def additions_by_type(df: DataFrame) -> DataFrame:
    """Counts per (year_added, type) of a table whose missing years are
    already imputed, so no row is lost."""
    return _count_by(df, "year_added", "type")


def releases_by_type(df: DataFrame, since: int = 2000) -> DataFrame:
    """Counts per (release_year, type) from `since` on, long form."""
    return _count_by(df.filter(F.col("release_year") >= since), "release_year", "type")


def release_type_pivot(df: DataFrame, lo: int = 2000, hi: int = 2021, last: int = 5) -> DataFrame:
    """Year by type release counts with zeros, for the latest `last` years
    that have rows.  A conditional aggregate is the pivot: one pass, no
    second job to discover the pivot values."""
    grid = (df.filter(F.col("release_year").between(lo, hi)).groupBy("release_year")
            .agg(F.count_if(F.col("type") == S.MOVIE).alias("movie"),
                 F.count_if(F.col("type") == S.SHOW).alias("tv_show")))
    return grid.orderBy(F.col("release_year").desc()).limit(last)


BINS_BY_TYPE = {S.MOVIE: 40, S.SHOW: 15}


def duration_histogram(df: DataFrame, bins_by_type=None, col: str = "duration_value") -> DataFrame:
    """Equal-width bins between each type's min and max, zero bins included;
    the max falls in the last bin, and a constant column gives one bin."""
    bins_by_type = BINS_BY_TYPE if bins_by_type is None else bins_by_type
    spark = df.sparkSession
    ks = spark.createDataFrame(list(bins_by_type.items()), "type string, k int")
    values = df.filter(F.col(col).isNotNull() & F.col("type").isin(*bins_by_type)).select(
        "type", F.col(col).cast("double").alias("v"))
    # One row per binned type: a proven-small side, broadcast to the scan.
    ranges = values.groupBy("type").agg(F.min("v").alias("m"), F.max("v").alias("top")).join(ks, "type")
    ranges = ranges.withColumn("k", F.when(F.col("m") == F.col("top"), F.lit(1)).otherwise(F.col("k")))
    ranges = ranges.withColumn("w", (F.col("top") - F.col("m")) / F.col("k"))
    binned = values.join(F.broadcast(ranges), "type").select(
        "type", F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("m")) / F.col("w")).cast("int") + 1, F.col("k")))
        .alias("bin"))
    counts = _count_by(binned, "type", "bin")
    grid = ranges.select("type", "m", "w", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    return (grid.join(counts, ["type", "bin"], "left")
            .select("type", F.col("bin").cast("int").alias("bin"),
                    (F.col("m") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
                    (F.col("m") + F.col("bin") * F.col("w")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def overview_kpis(df: DataFrame) -> DataFrame:
    """Total, movies, shows, distinct primary countries, first and last year."""
    return df.agg(
        _rows().alias("total"),
        F.count_if(F.col("type") == S.MOVIE).alias("movies"),
        F.count_if(F.col("type") == S.SHOW).alias("shows"),
        F.count_distinct("primary_country").alias("countries"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"))


def director_known_rate_by_type(df: DataFrame) -> DataFrame:
    """Percent of titles with a known director per type, 1 decimal."""
    return df.groupBy("type").agg(
        round_half_even(F.avg("director_known") * 100.0, 1).alias("pct"))


PICK_LIST_FEATURES = ("primary_genre", "secondary_genre", "primary_country", "rating", "title")


def distinct_values(df: DataFrame, features=PICK_LIST_FEATURES) -> DataFrame:
    """Sorted distinct non-null values of each feature, numbered from 1."""
    long = (df.select(*features).unpivot([], list(features), "feature", "value")
            .filter(F.col("value").isNotNull()).distinct())
    return dense_positions(long, "feature", "value").select("feature", "position", "value")


def _top1(counts: DataFrame, key: str) -> DataFrame:
    """Single most frequent key (ties to the smallest), as a one-row frame."""
    return counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(1)


def _scalar_top(counts: DataFrame, key: str):
    """(value, count) of the most frequent key as scalar subqueries; both
    null when there is no candidate."""
    top = _top1(counts, key).select(F.struct(F.col(key).alias("v"), F.col("n").alias("n"))).scalar()
    return top.getField("v"), top.getField("n")


def eda_summary(df: DataFrame, since: int = 2008) -> DataFrame:
    """One row: size, type shares and the leading country, genre, rating and
    addition year, each with its count (null and 0 when none)."""
    total = df.select(_rows()).scalar()
    country, country_n = _scalar_top(
        _count_by(df.filter(F.col("country").isNotNull() & (F.col("country") != S.UNKNOWN)), "country"),
        "country")
    genre, genre_n = _scalar_top(_count_by(df.select(F.explode("genres").alias("genre")), "genre"), "genre")
    rating, rating_n = _scalar_top(_count_by(df.filter(F.col("rating").isNotNull()), "rating"), "rating")
    year, year_n = _scalar_top(additions_per_year(df, since), "year_added")
    shares = df.agg(_rows().alias("N"), F.count_if(F.col("type") == S.MOVIE).alias("m"),
                    F.count_if(F.col("type") == S.SHOW).alias("s"))
    return shares.select(
        F.col("N").alias("total"),
        F.try_divide(F.col("m") * 100.0, F.col("N")).alias("movie_pct"),
        F.try_divide(F.col("s") * 100.0, F.col("N")).alias("show_pct"),
        country.alias("top_country"), F.coalesce(country_n, F.lit(0)).alias("top_country_n"),
        genre.alias("top_genre"), F.coalesce(genre_n, F.lit(0)).alias("top_genre_n"),
        rating.alias("top_rating"), F.coalesce(rating_n, F.lit(0)).alias("top_rating_n"),
        year.cast("int").alias("peak_added_year"), F.coalesce(year_n, F.lit(0)).alias("peak_added_n"))


def business_kpis(df: DataFrame) -> DataFrame:
    """One row of dashboard figures over the serving table."""
    market, _ = _scalar_top(_count_by(df.filter(F.col("primary_country").isNotNull()),
                                      "primary_country"), "primary_country")
    rating, _ = _scalar_top(_count_by(df.filter(F.col("rating").isNotNull()), "rating"), "rating")
    shares = df.agg(_rows().alias("N"), F.count_if(F.col("type") == S.MOVIE).alias("m"),
                    F.count_if(F.col("director") == S.UNKNOWN).alias("u"))
    movie_pct = F.try_divide(F.col("m") * 100.0, F.col("N"))
    return shares.select(
        F.col("N").alias("total"), movie_pct.alias("movie_pct"),
        (F.lit(100.0) - movie_pct).alias("show_pct"), market.alias("top_market"),
        rating.alias("top_rating"),
        F.try_divide(F.col("u") * 100.0, F.col("N")).alias("missing_director_pct"))


def top_countries(df: DataFrame, k: int = 10) -> DataFrame:
    """k most frequent whole country values; null and 'Unknown' left out."""
    counts = _count_by(df.filter(F.col("country").isNotNull() & (F.col("country") != S.UNKNOWN)),
                       "country")
    return top_k(counts, "country", k).select("rank", "country", "n")


def top_genres(df: DataFrame, k: int = 10) -> DataFrame:
    """k most frequent genres, counting every element of every list."""
    counts = _count_by(df.select(F.explode("genres").alias("genre")), "genre")
    return top_k(counts, "genre", k).select("rank", "genre", "n")


def top_ratings(df: DataFrame, k: int = 10) -> DataFrame:
    """k most frequent non-null ratings."""
    counts = _count_by(df.filter(F.col("rating").isNotNull()), "rating")
    return top_k(counts, "rating", k).select("rank", "rating", "n")


def top_primary_values(df: DataFrame, k: int = 10,
                       fields=("primary_genre", "primary_country")) -> DataFrame:
    """For each field, its k most frequent values ('Unknown' included)."""
    long = df.select(*fields).unpivot([], list(fields), "field", "value").filter(
        F.col("value").isNotNull())
    counts = _count_by(long, "field", "value")
    return top_k(counts, "value", k, partition_by=["field"]).select(
        "field", F.col("rank").cast("int").alias("rank"), "value", "n")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, for tests.


TOP_GENRES_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
counts AS (SELECT g AS genre, count(*) AS n FROM clean, unnest(genres) AS t(g) GROUP BY g)
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS rank, genre, n
FROM counts ORDER BY n DESC, genre LIMIT 10
"""

TOP_COUNTRIES_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
counts AS (SELECT country, count(*) AS n FROM clean
           WHERE country IS NOT NULL AND country <> 'Unknown' GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS rank, country, n
FROM counts ORDER BY n DESC, country LIMIT 10
"""

TOP_RATINGS_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
counts AS (SELECT rating, count(*) AS n FROM clean WHERE rating IS NOT NULL GROUP BY rating)
SELECT CAST(row_number() OVER (ORDER BY n DESC, rating) AS INTEGER) AS rank, rating, n
FROM counts ORDER BY n DESC, rating LIMIT 10
"""

TYPE_MIX_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT type, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM clean) AS pct
FROM clean WHERE type IS NOT NULL GROUP BY type
"""

ADDITIONS_PER_YEAR_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT year_added, count(*) AS n FROM clean WHERE year_added >= 2008 GROUP BY year_added
"""

RELEASES_PER_YEAR_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT release_year, count(*) AS n FROM clean WHERE release_year >= 1990 GROUP BY release_year
"""

RATING_BY_TYPE_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL})
SELECT rating, type, count(*) AS n FROM srv GROUP BY rating, type
"""

ADDITIONS_BY_TYPE_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL})
SELECT year_added, type, count(*) AS n FROM srv GROUP BY year_added, type
"""

RELEASES_BY_TYPE_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL})
SELECT release_year, type, count(*) AS n FROM srv WHERE release_year >= 2000
GROUP BY release_year, type
"""

RELEASE_TYPE_PIVOT_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT release_year, count(*) FILTER (WHERE type = 'Movie') AS movie,
       count(*) FILTER (WHERE type = 'TV Show') AS tv_show
FROM clean WHERE release_year BETWEEN 2000 AND 2021
GROUP BY release_year ORDER BY release_year DESC LIMIT 5
"""

OVERVIEW_KPIS_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL})
SELECT count(*) AS total, count(*) FILTER (WHERE type = 'Movie') AS movies,
       count(*) FILTER (WHERE type = 'TV Show') AS shows,
       count(DISTINCT primary_country) AS countries,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM srv
"""

DIRECTOR_KNOWN_RATE_BY_TYPE_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL})
SELECT type, round_even(100.0 * avg(director_known), 1) AS pct FROM srv GROUP BY type
"""

TOP_PRIMARY_VALUES_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL}),
long AS (SELECT 'primary_genre' AS field, primary_genre AS value FROM srv
         UNION ALL SELECT 'primary_country', primary_country FROM srv),
counts AS (SELECT field, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY field, value),
ranked AS (SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS INTEGER)
                  AS rank, value, n FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""

EDA_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
c AS (SELECT country AS v, count(*) AS n FROM clean WHERE country IS NOT NULL AND country <> 'Unknown'
      GROUP BY country ORDER BY n DESC, v LIMIT 1),
g AS (SELECT x AS v, count(*) AS n FROM clean, unnest(genres) AS t(x) GROUP BY x
      ORDER BY n DESC, v LIMIT 1),
r AS (SELECT rating AS v, count(*) AS n FROM clean WHERE rating IS NOT NULL GROUP BY rating
      ORDER BY n DESC, v LIMIT 1),
y AS (SELECT year_added AS v, count(*) AS n FROM clean WHERE year_added >= 2008 GROUP BY year_added
      ORDER BY n DESC, v LIMIT 1)
SELECT count(*) AS total,
       100.0 * count(*) FILTER (WHERE type = 'Movie') / count(*) AS movie_pct,
       100.0 * count(*) FILTER (WHERE type = 'TV Show') / count(*) AS show_pct,
       (SELECT v FROM c) AS top_country, coalesce((SELECT n FROM c), 0) AS top_country_n,
       (SELECT v FROM g) AS top_genre, coalesce((SELECT n FROM g), 0) AS top_genre_n,
       (SELECT v FROM r) AS top_rating, coalesce((SELECT n FROM r), 0) AS top_rating_n,
       (SELECT v FROM y) AS peak_added_year, coalesce((SELECT n FROM y), 0) AS peak_added_n
FROM clean
"""

BUSINESS_KPIS_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL})
SELECT count(*) AS total,
       100.0 * count(*) FILTER (WHERE type = 'Movie') / count(*) AS movie_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE type = 'Movie') / count(*) AS show_pct,
       (SELECT primary_country FROM srv WHERE primary_country IS NOT NULL GROUP BY primary_country
        ORDER BY count(*) DESC, primary_country LIMIT 1) AS top_market,
       (SELECT rating FROM srv WHERE rating IS NOT NULL GROUP BY rating
        ORDER BY count(*) DESC, rating LIMIT 1) AS top_rating,
       100.0 * count(*) FILTER (WHERE director = 'Unknown') / count(*) AS missing_director_pct
FROM srv
"""

DURATION_HISTOGRAM_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL}),
v AS (SELECT type, duration_value AS v FROM srv
      WHERE duration_value IS NOT NULL AND type IN ('Movie', 'TV Show')),
k AS (SELECT * FROM (VALUES ('Movie', 40), ('TV Show', 15)) AS t(type, k)),
r AS (SELECT type, min(v) AS m, max(v) AS top FROM v GROUP BY type),
rk AS (SELECT r.type, m, top, CASE WHEN m = top THEN 1 ELSE k.k END AS k FROM r JOIN k USING (type)),
rw AS (SELECT *, (top - m) / k AS w FROM rk),
b AS (SELECT v.type, CASE WHEN w = 0 THEN 1
                          ELSE least(CAST(floor((v - m) / w) AS INTEGER) + 1, k) END AS bin
      FROM v JOIN rw USING (type)),
c AS (SELECT type, bin, count(*) AS n FROM b GROUP BY type, bin),
g AS (SELECT type, m, w, unnest(range(1, k + 1)) AS bin FROM rw)
SELECT g.type, CAST(g.bin AS INTEGER) AS bin, m + (g.bin - 1) * w AS lo, m + g.bin * w AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.type = g.type AND c.bin = g.bin
"""

DISTINCT_VALUES_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL}),
f AS (SELECT primary_genre,
             coalesce(list_filter(list_transform(string_split(listed_in, ','),
                                                 lambda x: regexp_replace(x, '^[\\t-\\r\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')),
                                  lambda x: x <> '')[2], 'None') AS secondary_genre,
             primary_country, rating, title FROM srv),
long AS (UNPIVOT f ON primary_genre, secondary_genre, primary_country, rating, title
         INTO NAME feature VALUE value),
d AS (SELECT DISTINCT feature, value FROM long WHERE value IS NOT NULL)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) AS INTEGER) AS position, value
FROM d
"""
