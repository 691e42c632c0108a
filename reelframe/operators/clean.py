"""Cleaning: placeholders, defaults, repeats, whitespace and imputation.

`clean_catalog` applies the steps in a fixed order: placeholders are replaced
and exact repeats dropped *before* text is trimmed, so rows that differ only
in padding stay apart and a padded ' Not Given' survives as 'Not Given'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.functions import split_tags as split_expr, strip_to_null
from reelframe.operators import columns as C
from reelframe.operators.catalog_sql import (
    CLEAN_CATALOG_SQL, REPLACED_RAW_SQL, trim_null_sql,
)
from reelframe.operators.ranking import BROADCAST_ROWS

# Exact spellings that mean "missing", per column; null always counts.
PLACEHOLDERS = {
    "country": ("Not Given",),
    "director": ("", " ", "Not Given"),
}

# Values that fill nulls for the dashboard and the recommender.
SERVING_DEFAULTS = {
    "director": S.UNKNOWN,
    "country": S.UNKNOWN,
    "rating": "Not Rated",
    "listed_in": "",
    "cast": "",
    "description": "",
}


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def placeholder_exprs(tokens_by_col=None, fill: str = S.UNKNOWN) -> dict[str, Column]:
    tokens_by_col = PLACEHOLDERS if tokens_by_col is None else tokens_by_col
    return {c: F.when(F.col(c).isNull() | F.col(c).isin(*toks), F.lit(fill)).otherwise(F.col(c))
            for c, toks in tokens_by_col.items()}


def replace_placeholders(df: DataFrame, tokens_by_col=None, fill: str = S.UNKNOWN) -> DataFrame:
    """Replace null and exact placeholder spellings with `fill` (no trimming,
    case-sensitive)."""
    return _replace(df, placeholder_exprs(tokens_by_col, fill))


def fill_defaults(df: DataFrame, defaults=None) -> DataFrame:
    """Replace nulls only; a missing cast or description column is added empty."""
    defaults = SERVING_DEFAULTS if defaults is None else defaults
    for c in ("cast", "description"):
        if c in defaults and c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def drop_missing(df: DataFrame, cols=("title",)) -> DataFrame:
    """Drop rows with a null in any of cols; whitespace-only text is kept."""
    return df.na.drop(how="any", subset=list(cols))


def group_repeats(df: DataFrame, id_col: str = S.ID) -> DataFrame:
    """drop_exact_duplicates by grouping all rows, which shuffles them once and
    runs no job before.

    A grouped minimum rather than a window: the partial aggregate collapses
    a hot group of copies on each map task before the shuffle.
    """
    data_cols = [c for c in df.columns if c != id_col]
    return df.groupBy(*data_cols).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def drop_exact_duplicates(df: DataFrame, id_col: str = S.ID) -> DataFrame:
    """Keep the lowest id of rows equal in every other column (null equals
    null).

    Only rows that share a hash with another one are grouped and shuffled; the
    others can't have a copy.  Where copies are so many that their hashes are
    no small table, all rows are grouped.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*[c for c in df.columns if c != id_col]))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_hash").checkpoint()
    if shared.count() > BROADCAST_ROWS:
        return group_repeats(df, id_col)
    single = hashed.join(F.broadcast(shared), "_hash", "left_anti").select(*df.columns)
    return single.unionByName(group_repeats(hashed.join(F.broadcast(shared), "_hash", "left_semi").select(*df.columns), id_col))


def trim_strings(df: DataFrame, exclude=(S.ID,)) -> DataFrame:
    """Strip Unicode whitespace from both ends of every text column; text
    left empty becomes null."""
    return _replace(df, {c: strip_to_null(c) for c in S.text_columns(df, exclude)})


def impute_median(df: DataFrame, cols=("duration_value", "year_added")) -> DataFrame:
    """Cast cols to double and fill nulls with the column's exact median over
    the whole table (mean of the two middle values for an even count).

    The median is a scalar subquery: Spark computes it once and uses it as a
    constant, with no join.  Exact percentiles keep each distinct value in
    memory, which suits bounded domains such as years and durations.
    """
    exprs = {}
    for c in cols:
        median = df.select(F.median(F.col(c).cast("double"))).scalar()
        exprs[c] = F.coalesce(F.col(c).cast("double"), median)
    return _replace(df, exprs)


def slice_catalog(df: DataFrame, lo: int = 2000, hi: int = 2021, type_value: str = S.MOVIE,
                  exclude_country: str = S.UNKNOWN,
                  cols=("row_id", "title", "country", "release_year")) -> DataFrame:
    """Rows in an inclusive release-year range, of one type, and not of the
    excluded country (a null country passes); a column subset."""
    cond = (F.col("release_year").between(lo, hi) & (F.col("type") == F.lit(type_value))
            & ~F.col("country").eqNullSafe(F.lit(exclude_country)))
    return df.filter(cond).select(*cols)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """The clean catalog: placeholders replaced, exact repeats dropped, text
    trimmed, then dates, durations and genre lists parsed."""
    return parsed(drop_exact_duplicates(replace_placeholders(raw.select(*S.RAW_COLUMNS))))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Every line cleaned by itself; repeats stay."""
    return parsed(replace_placeholders(raw.select(*S.RAW_COLUMNS)))


def parsed(df: DataFrame) -> DataFrame:
    """Lines with trimmed text, and dates, durations and genre lists parsed."""
    df = trim_strings(df)
    derived = {**C.date_columns(), **C.duration_columns()}
    return df.select(
        *[derived["date_added"].alias("date_added") if c == "date_added" else F.col(c)
          for c in S.RAW_COLUMNS],
        derived["year_added"].alias("year_added"),
        derived["month_added"].alias("month_added"),
        derived["duration_value"].alias("duration_value"),
        derived["duration_unit"].alias("duration_unit"),
        split_expr("listed_in").alias("genres"),
    )


def serving_table(clean: DataFrame) -> DataFrame:
    """The dashboard's table: untitled rows dropped, nulls filled with
    defaults, year_added and duration_value median-imputed over the kept
    rows, plus primary genre and country and the director flag.  A 'Not
    Given' left over from trimming is kept as it is."""
    df = fill_defaults(drop_missing(clean, ["title"]))
    df = impute_median(df, ["year_added", "duration_value"])
    return df.select(
        *S.CLEAN_COLUMNS,
        C.primary_genre_expr().alias("primary_genre"),
        C.first_part("country").alias("primary_country"),
        C.known_flag_expr().alias("director_known"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, for tests.

DROP_EXACT_DUPLICATES_SQL = """
SELECT min(row_id) AS row_id, show_id, type, title, director, "cast", country, date_added,
       release_year, rating, duration, listed_in, description
FROM catalog_raw
GROUP BY show_id, type, title, director, "cast", country, date_added, release_year, rating,
         duration, listed_in, description
"""

TRIM_STRINGS_SQL = f"""
SELECT row_id, {', '.join(f'{trim_null_sql(c)} AS {c}' for c in
                          ['show_id', 'type', 'title', 'director', '"cast"', 'country', 'date_added'])},
       release_year, {', '.join(f'{trim_null_sql(c)} AS {c}' for c in
                                ['rating', 'duration', 'listed_in', 'description'])}
FROM catalog_raw
"""

IMPUTE_MEDIAN_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT row_id,
       coalesce(duration_value::DOUBLE, (SELECT median(duration_value::DOUBLE) FROM clean)) AS duration_value,
       coalesce(year_added::DOUBLE, (SELECT median(year_added::DOUBLE) FROM clean)) AS year_added
FROM clean
"""

REPLACE_PLACEHOLDERS_SQL = f"SELECT row_id, director, country FROM ({REPLACED_RAW_SQL})"

FILL_DEFAULTS_SQL = """
SELECT row_id, coalesce(director, 'Unknown') AS director, coalesce(country, 'Unknown') AS country,
       coalesce(rating, 'Not Rated') AS rating, coalesce(listed_in, '') AS listed_in,
       coalesce("cast", '') AS "cast", coalesce(description, '') AS description
FROM catalog_raw
"""

DROP_MISSING_TITLES_SQL = "SELECT * FROM catalog_raw WHERE title IS NOT NULL"

SLICE_CATALOG_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT row_id, title, country, release_year FROM clean
WHERE release_year BETWEEN 2000 AND 2021 AND type = 'Movie' AND country IS DISTINCT FROM 'Unknown'
"""
