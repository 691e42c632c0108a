"""Profiling and data-quality reports.

Every report is one aggregate pass (partial aggregation on each task, one
small final merge) followed by an unpivot of its single row, so the work
grows with the table but the result stays a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import clean as CL
from reelframe.operators import columns as C
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL, DATE_SQL, strip_sql
from reelframe.operators.features import FILM_RATINGS


def _unpivot_one_row(row: DataFrame, cols: list[str], name: str = "column",
                     value: str = "n") -> DataFrame:
    return row.unpivot([], cols, name, value)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, declared type, and
    the table's row and column counts."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column string, data_type string")
    n_rows = df.select(F.count(F.lit(1))).scalar()
    return meta.select("position", "column", "data_type", n_rows.alias("n_rows"),
                       F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """Number of nulls in every column, zeros included."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return _unpivot_one_row(row, df.columns)


def placeholder_counts(df: DataFrame, token: str = S.NOT_GIVEN) -> DataFrame:
    """Exact matches of token per text column; only columns with a match."""
    cols = S.text_columns(df)
    row = df.agg(*[F.count_if(F.col(c) == F.lit(token)).alias(c) for c in cols])
    return _unpivot_one_row(row, cols).filter(F.col("n") > 0)


def duplicate_counts(df: DataFrame, keys=("title",), id_col: str = S.ID) -> DataFrame:
    """Rows beyond the first, over all non-id columns and over the keys.

    Null equals null; comparison is exact.  Distinct counts are computed as
    grouped aggregates, so a hot value is combined on each task first.
    """
    data_cols = [c for c in df.columns if c != id_col]
    n = df.select(F.count(F.lit(1))).scalar()
    distinct_rows = df.select(*data_cols).distinct().select(F.count(F.lit(1))).scalar()
    distinct_keys = df.select(*keys).distinct().select(F.count(F.lit(1))).scalar()
    return df.sparkSession.range(1).select(
        (n - distinct_rows).alias("repeated_rows"), (n - distinct_keys).alias("repeated_titles"))


NUMERIC_COLUMNS = ("release_year", "year_added", "duration_value")


def describe_numeric(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per
    numeric column, over non-null values."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
            F.max(x).alias("max")).alias(c))
    row = df.agg(*aggs)
    stats = row.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("s")).select("s.*")
    return stats.select("column", "count", "mean", "std", "min",
                        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                        F.col("q")[2].alias("p75"), "max")


def missing_rates(df: DataFrame, cols=("director", "country"), token: str = S.UNKNOWN) -> DataFrame:
    """Percent of all rows whose value equals token exactly (null when the
    table is empty)."""
    n = F.count(F.lit(1))
    row = df.agg(*[F.try_divide(F.count_if(F.col(c) == F.lit(token)) * F.lit(100.0), n).alias(c)
                   for c in cols])
    return _unpivot_one_row(row, list(cols), value="pct")


def cleaning_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: shapes before and after cleaning, rows removed, raw countries
    exactly 'Not Given', and raw repeated titles (null equals null)."""
    raw_rows = raw.select(F.count(F.lit(1))).scalar()
    clean_rows = clean.select(F.count(F.lit(1))).scalar()
    replaced = raw.select(F.count_if(F.col("country") == F.lit(S.NOT_GIVEN))).scalar()
    titles = raw.select("title").distinct().select(F.count(F.lit(1))).scalar()
    return raw.sparkSession.range(1).select(
        raw_rows.alias("raw_rows"), F.lit(len(raw.columns)).cast("int").alias("raw_columns"),
        clean_rows.alias("clean_rows"), F.lit(len(clean.columns)).cast("int").alias("clean_columns"),
        (raw_rows - clean_rows).alias("rows_removed"), replaced.alias("countries_replaced"),
        (raw_rows - titles).alias("repeated_titles"))


PROFILE_TEXT_COLUMNS = ("show_id", "type", "title", "director", "cast", "country", "rating",
                        "duration", "listed_in", "description", "month_added", "duration_unit")


def approx_distinct_counts(df: DataFrame, cols=PROFILE_TEXT_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per text column,
    with the exact null count.

    The columns are unpivoted to (column, value) so one sketch per column is
    kept as a grouped aggregate; memory per column is fixed by rsd however
    large the table."""
    long = df.select(*cols).unpivot([], list(cols), "column", "value")
    return long.groupBy("column").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).alias("exact_nulls"))


def approx_duration_quantiles(df: DataFrame, cols=("duration_value", "release_year", "year_added"),
                              types=(S.MOVIE, S.SHOW), accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per type and column from mergeable quantile
    sketches: values come from the data (no interpolation) and each is
    within n/accuracy ranks of its exact position."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = [F.struct(F.lit(c).alias("column"), F.count(c).alias("n"),
                     F.percentile_approx(F.col(c).cast("int"), probs, accuracy).alias("q")).alias(c)
            for c in cols]
    grouped = df.filter(F.col("type").isin(*types)).groupBy("type").agg(*aggs)
    long = grouped.select("type", F.explode(F.array(*[F.col(c) for c in cols])).alias("s"))
    return long.select("type", "s.column", "s.n", F.col("s.q")[0].alias("p25"),
                       F.col("s.q")[1].alias("p50"), F.col("s.q")[2].alias("p75"))


def catalog_validation_report(raw: DataFrame) -> DataFrame:
    """One row per (row_id, issue) for rows cleaning would drop, fill or fail
    to parse: title_missing, date_unparsed, duration_unparsed,
    rating_missing, unexpected_type, repeat.  A repeat equals an earlier row
    in every column as delivered."""
    parsed_date = C.date_columns()["date_added"]
    parsed_duration = C.duration_columns()["duration_value"]
    checks = [
        ("title_missing", F.col("title").isNull()),
        ("date_unparsed", F.col("date_added").isNotNull() & parsed_date.isNull()),
        ("duration_unparsed", F.col("duration").isNotNull() & parsed_duration.isNull()),
        ("rating_missing", F.col("rating").isNull()),
        ("unexpected_type", ~F.coalesce(F.col("type").isin(S.MOVIE, S.SHOW), F.lit(False))),
    ]
    per_row = raw.select(S.ID, F.explode(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull())).alias("issue"))
    kept = CL.drop_exact_duplicates(raw.select(*S.RAW_COLUMNS))
    # Repeats are the rows whose id was not kept: an anti-join on the unique
    # id spreads evenly, even when one group of copies is very large.
    repeats = (raw.select(S.ID).join(kept.select(S.ID), S.ID, "left_anti")
               .select(S.ID, F.lit("repeat").alias("issue")))
    return per_row.unionByName(repeats)


def identical_content_groups(content: DataFrame, text: str = "content_clean") -> DataFrame:
    """(group_row_id, row_id, n) for rows that share a non-empty text with
    another; the group is named by its lowest row_id.

    Groups are counted before they are joined back, so one large group of
    copies is merged on each task and its rows stay spread."""
    keyed = content.filter(F.length(text) > 0).select(S.ID, F.sha2(F.col(text), 256).alias("_text"))
    groups = keyed.groupBy("_text").agg(F.min(S.ID).alias("group_row_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return keyed.join(groups, "_text").select("group_row_id", S.ID, "n")


def rating_genre_conflicts(clean: DataFrame) -> DataFrame:
    """Titles whose film rating contradicts a TV genre: (row_id, type, rating,
    tv_genre, second_genre, n_type).  second_genre tells whether the second
    genre is the contradicting one, n_type how many such titles the type has."""
    genres = F.filter("genres", lambda g: F.length(g) > 0)
    tv = F.filter(genres, lambda g: g.contains("TV"))
    found = (clean.filter(F.col("rating").isin(*FILM_RATINGS) & (F.size(tv) > 0))
             .select(S.ID, "type", "rating", tv[0].alias("tv_genre"),
                     F.coalesce(F.get(genres, F.lit(1)).contains("TV"), F.lit(False)).alias("second_genre")))
    # One row per type, so the join is a broadcast of a handful of rows.
    per_type = found.groupBy("type").agg(F.count(F.lit(1)).alias("n_type"))
    return found.join(F.broadcast(per_type), "type").select(
        S.ID, "type", "rating", "tv_genre", "second_genre", "n_type")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, for tests.


NULL_COUNTS_SQL = "UNPIVOT (SELECT " + ", ".join(
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in S.RAW_COLUMNS
) + " FROM catalog_raw) ON COLUMNS(*) INTO NAME \"column\" VALUE n"

PLACEHOLDER_COUNTS_SQL = "SELECT * FROM (UNPIVOT (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE \"{c}\" = 'Not Given') AS \"{c}\"" for c in S.RAW_COLUMNS
    if c not in ("row_id", "release_year")
) + " FROM catalog_raw) ON COLUMNS(*) INTO NAME \"column\" VALUE n) WHERE n > 0"

DUPLICATE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM catalog_raw)
         - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM catalog_raw)) AS repeated_rows,
       (SELECT count(*) FROM catalog_raw)
         - (SELECT count(*) FROM (SELECT DISTINCT title FROM catalog_raw)) AS repeated_titles
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
long AS (UNPIVOT (SELECT release_year::DOUBLE AS release_year, year_added::DOUBLE AS year_added,
                         duration_value::DOUBLE AS duration_value FROM clean)
         ON release_year, year_added, duration_value INTO NAME "column" VALUE x)
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM long GROUP BY "column"
"""

MISSING_RATES_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT 'director' AS "column", 100.0 * count(*) FILTER (WHERE director = 'Unknown') / count(*) AS pct
FROM clean
UNION ALL
SELECT 'country', 100.0 * count(*) FILTER (WHERE country = 'Unknown') / count(*) FROM clean
"""

CLEANING_AUDIT_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT (SELECT count(*) FROM catalog_raw) AS raw_rows, 13 AS raw_columns,
       (SELECT count(*) FROM clean) AS clean_rows, 18 AS clean_columns,
       (SELECT count(*) FROM catalog_raw) - (SELECT count(*) FROM clean) AS rows_removed,
       (SELECT count(*) FROM catalog_raw WHERE country = 'Not Given') AS countries_replaced,
       (SELECT count(*) FROM catalog_raw)
         - (SELECT count(*) FROM (SELECT DISTINCT title FROM catalog_raw)) AS repeated_titles
"""

TABLE_PROFILE_SQL = """
SELECT position, "column", data_type, (SELECT count(*) FROM catalog_raw) AS n_rows, 13 AS n_columns
FROM (VALUES """ + ", ".join(
    f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')" for i, f in enumerate(S.RAW_SCHEMA.fields)
) + """) AS t(position, "column", data_type)
"""

CATALOG_VALIDATION_REPORT_SQL = f"""
WITH kept AS (
  SELECT min(row_id) AS row_id FROM catalog_raw
  GROUP BY show_id, type, title, director, "cast", country, date_added, release_year, rating, duration,
           listed_in, description),
dates AS (SELECT row_id, date_added, {DATE_SQL} AS parsed
          FROM (SELECT row_id, date_added, {strip_sql('date_added')} AS d FROM catalog_raw))
SELECT row_id, 'title_missing' AS issue FROM catalog_raw WHERE title IS NULL
UNION ALL SELECT row_id, 'date_unparsed' FROM dates WHERE date_added IS NOT NULL AND parsed IS NULL
UNION ALL SELECT row_id, 'duration_unparsed' FROM catalog_raw
  WHERE duration IS NOT NULL AND TRY_CAST(nullif(regexp_extract(duration, '(\\d+)\\s*(\\w+)', 1), '') AS INTEGER) IS NULL
UNION ALL SELECT row_id, 'rating_missing' FROM catalog_raw WHERE rating IS NULL
UNION ALL SELECT row_id, 'unexpected_type' FROM catalog_raw WHERE type IS NULL OR type NOT IN ('Movie', 'TV Show')
UNION ALL SELECT row_id, 'repeat' FROM catalog_raw WHERE row_id NOT IN (SELECT row_id FROM kept)
"""


def near_duplicate_groups(clean: DataFrame) -> DataFrame:
    """(group_row_id, row_id, n): rows of the clean catalog that are equal in
    every data column once cleaned (they differed only by surrounding
    whitespace, so exact-repeat removal kept both) but remain separate rows.

    Rows are grouped on a SHA-256 of their cleaned content; each row of a
    group of n >= 2 is listed with the group's lowest row_id, so a large
    group costs one row per member, never one per pair.
    """
    data = [c for c in clean.columns if c != S.ID]
    keyed = clean.select(S.ID, F.sha2(F.to_json(F.struct(*data)), 256).alias("_k"))
    groups = keyed.groupBy("_k").agg(F.min(S.ID).alias("group_row_id"), F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > 1)
    return keyed.join(groups, "_k").select("group_row_id", S.ID, "n")

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
g AS (SELECT row_id,
             min(row_id) OVER (PARTITION BY show_id, type, title, director, "cast", country, date_added,
                                            release_year, rating, duration, listed_in, description) AS group_row_id,
             count(*) OVER (PARTITION BY show_id, type, title, director, "cast", country, date_added,
                                         release_year, rating, duration, listed_in, description) AS n
      FROM clean)
SELECT group_row_id, row_id, n FROM g WHERE n > 1
"""
