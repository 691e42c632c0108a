"""Derived columns: dates, durations, tag lists and classifier fields.

Each function keeps row_id and returns only what it derives, so it can be
used on its own or folded into a larger projection with `with_*` helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL, DATE_SQL, SERVING_TABLE_SQL, strip_sql
from reelframe.functions import (
    first_part, normalize_text as normalize_expr, parse_date, split_tags as split_expr,
    strip_ws,
)

# First run of digits, optional whitespace, then a word of [A-Za-z0-9_]
# (Java's \w without the Unicode flag); backtracking means a bare '90'
# reads as 9 and '0'.
DURATION_PATTERN = r"(\d+)\s*(\w+)"


def date_columns(c: str = "date_added") -> dict[str, Column]:
    d = parse_date(strip_ws(c))
    return {
        "date_added": d,
        "year_added": F.year(d),
        "month_added": F.date_format(d, "MMMM"),
    }


def duration_columns(c: str = "duration") -> dict[str, Column]:
    value = F.nullif(F.regexp_extract(F.col(c), DURATION_PATTERN, 1), F.lit(""))
    unit = F.nullif(F.regexp_extract(F.col(c), DURATION_PATTERN, 2), F.lit(""))
    return {"duration_value": value.try_cast("int"), "duration_unit": unit}


def parse_dates(df: DataFrame, c: str = "date_added") -> DataFrame:
    """row_id, date_added as a date, year_added and the full month name."""
    cols = date_columns(c)
    return df.select(S.ID, *[v.alias(k) for k, v in cols.items()])


def split_duration(df: DataFrame, c: str = "duration") -> DataFrame:
    """row_id, duration_value and duration_unit; units are not unified."""
    cols = duration_columns(c)
    return df.select(S.ID, *[v.alias(k) for k, v in cols.items()])


def extract_number(df: DataFrame, c: str = "duration") -> DataFrame:
    """row_id and the first run of ASCII digits of the duration text."""
    digits = F.nullif(F.regexp_extract(F.col(c), r"([0-9]+)", 1), F.lit(""))
    return df.select(S.ID, digits.try_cast("int").alias("duration_value"))


def split_tags(df: DataFrame, c: str = "listed_in", drop_empty: bool = False) -> DataFrame:
    """row_id and the genre list of the comma-joined text."""
    return df.select(S.ID, split_expr(c, drop_empty).alias("genres"))


def parse_tag_list(df: DataFrame, c: str = "genres") -> DataFrame:
    """Restore genre lists from text saved as bracketed list literals.

    Text starting with '[' is read as a list of quoted strings with
    backslash escapes; other text is comma-split and stripped.
    """
    text = F.col(c)
    # One quoted element: single- or double-quoted, with backslash escapes.
    element = r"'(?:[^'\\]|\\.)*'" + "|" + r'"(?:[^"\\]|\\.)*"'
    quoted = F.regexp_extract_all(text, F.lit(element), 0)
    elements = F.transform(quoted, lambda x: F.regexp_replace(
        F.substring(x, F.lit(2), F.length(x) - 2), r"\\(.)", "$1"))
    parsed = F.when(F.startswith(text, F.lit("[")), elements).otherwise(split_expr(text))
    return df.select(S.ID, parsed.alias("genres"))


def explode_tags(df: DataFrame, c: str = "genres") -> DataFrame:
    """One row per element of each genre list: row_id, position from 1, genre."""
    return df.select(S.ID, F.posexplode(c).alias("pos", "genre")).select(
        S.ID, (F.col("pos") + 1).cast("int").alias("position"), "genre")


def primary_genre_expr(c: str = "listed_in") -> Column:
    empty = F.col(c).isNull() | (strip_ws(c) == F.lit(""))
    return F.when(empty, F.lit(S.UNKNOWN)).otherwise(first_part(c))


def primary_values(df: DataFrame) -> DataFrame:
    """row_id, first genre ('Unknown' when there is none) and first country."""
    return df.select(S.ID, primary_genre_expr().alias("primary_genre"),
                     first_part("country").alias("primary_country"))


def tag_feature_columns() -> dict[str, Column]:
    genres = split_expr("listed_in", drop_empty=True)
    return {
        "secondary_genre": F.coalesce(F.get(genres, 1), F.lit("None")),
        "num_genres": F.greatest(F.size(genres), F.lit(1)).cast("int"),
        "num_countries": F.size(F.split(F.col("country"), ",")).cast("int"),
    }


def tag_features(df: DataFrame) -> DataFrame:
    """row_id, second non-empty genre or 'None', genre count (at least 1) and
    country count (empty parts included)."""
    return df.select(S.ID, *[v.alias(k) for k, v in tag_feature_columns().items()])


def known_flag_expr(c: str = "director") -> Column:
    return (~F.col(c).eqNullSafe(F.lit(S.UNKNOWN))).cast("int")


def known_flag(df: DataFrame, c: str = "director") -> DataFrame:
    """row_id and director_known: 0 only for exactly 'Unknown'."""
    return df.select(S.ID, known_flag_expr(c).alias("director_known"))


def content_expr(description_chars: int = 200) -> Column:
    return F.concat_ws(" ", F.col("listed_in"), F.col("director"), F.col("cast"), F.col("country"),
                       F.substring(F.col("description"), 1, description_chars))


def content_text(df: DataFrame, description_chars: int = 200) -> DataFrame:
    """row_id and the text a title is compared on: genres, director, cast,
    country and the start of the description (type and title excluded)."""
    return df.select(S.ID, content_expr(description_chars).alias("content"))


def normalize_text(df: DataFrame, c: str = "content") -> DataFrame:
    """row_id and content_clean: lower-case a-z0-9 words split by single spaces."""
    return df.select(S.ID, normalize_expr(c).alias("content_clean"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, for tests.

PARSE_DATES_SQL = f"""
SELECT row_id, date_added, CAST(year(date_added) AS INTEGER) AS year_added,
       strftime(date_added, '%B') AS month_added
FROM (SELECT row_id, {DATE_SQL} AS date_added
      FROM (SELECT row_id, {strip_sql('date_added')} AS d FROM catalog_raw))
"""

SPLIT_DURATION_SQL = r"""
SELECT row_id,
       TRY_CAST(nullif(regexp_extract(duration, '(\d+)\s*(\w+)', 1), '') AS INTEGER) AS duration_value,
       nullif(regexp_extract(duration, '(\d+)\s*(\w+)', 2), '') AS duration_unit
FROM catalog_raw
"""

EXTRACT_NUMBER_SQL = """
SELECT row_id, TRY_CAST(nullif(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) AS duration_value
FROM catalog_raw
"""

SPLIT_TAGS_SQL = f"""
SELECT row_id, list_transform(string_split(listed_in, ','), lambda x: {strip_sql('x')}) AS genres
FROM catalog_raw
"""

EXPLODE_TAGS_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT row_id, CAST(unnest(generate_series(1, len(genres))) AS INTEGER) AS position,
       unnest(genres) AS genre
FROM clean WHERE genres IS NOT NULL AND len(genres) > 0
"""

PRIMARY_VALUES_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT row_id,
       CASE WHEN listed_in IS NULL OR {strip_sql('listed_in')} = '' THEN 'Unknown'
            ELSE {strip_sql("split_part(listed_in, ',', 1)")} END AS primary_genre,
       {strip_sql("split_part(country, ',', 1)")} AS primary_country
FROM clean
"""

TAG_FEATURES_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL}),
l AS (SELECT row_id, country,
             list_filter(list_transform(string_split(listed_in, ','), lambda x: {strip_sql('x')}),
                         lambda x: x <> '') AS g
      FROM srv)
SELECT row_id, coalesce(g[2], 'None') AS secondary_genre,
       CAST(greatest(len(g), 1) AS INTEGER) AS num_genres,
       CAST(len(string_split(country, ',')) AS INTEGER) AS num_countries
FROM l
"""

KNOWN_FLAG_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT row_id, CASE WHEN director = 'Unknown' THEN 0 ELSE 1 END AS director_known FROM clean
"""

CONTENT_TEXT_SQL = f"""
WITH srv AS ({SERVING_TABLE_SQL})
SELECT row_id, concat_ws(' ', listed_in, director, "cast", country, substring(description, 1, 200)) AS content
FROM srv
"""

NORMALIZE_TEXT_SQL = f"""
SELECT row_id, trim(regexp_replace(lower(content), '[^a-z0-9]+', ' ', 'g')) AS content_clean
FROM ({CONTENT_TEXT_SQL})
"""
