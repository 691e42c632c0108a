"""DuckDB statements of the catalog stages (clean catalog, serving table).

They state the cleaning rules in SQL independently of the Spark code, over
views named like the tables, so tests can compare the two.
"""

# Unicode White_Space for RE2 (DuckDB's regex engine).
_WS = r"[\t-\r\x{85}\p{Z}]"


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def trim_null_sql(c: str) -> str:
    return f"nullif({strip_sql(c)}, '')"


REPLACED_RAW_SQL = """
SELECT row_id, show_id, type, title,
       CASE WHEN director IS NULL OR director IN ('', ' ', 'Not Given') THEN 'Unknown'
            ELSE director END AS director,
       "cast",
       CASE WHEN country IS NULL OR country = 'Not Given' THEN 'Unknown' ELSE country END AS country,
       date_added, release_year, rating, duration, listed_in, description
FROM catalog_raw
"""

DEDUPLICATED_RAW_SQL = f"""
SELECT min(row_id) AS row_id, show_id, type, title, director, "cast", country, date_added,
       release_year, rating, duration, listed_in, description
FROM ({REPLACED_RAW_SQL})
GROUP BY show_id, type, title, director, "cast", country, date_added, release_year, rating,
         duration, listed_in, description
"""

DATE_SQL = ("coalesce(try_strptime(d, '%m/%d/%Y'), try_strptime(d, '%B %d, %Y'), "
             "try_strptime(d, '%Y-%m-%d'))::DATE")

CLEAN_CATALOG_SQL = f"""
WITH trimmed AS (
  SELECT row_id, {trim_null_sql('show_id')} AS show_id, {trim_null_sql('type')} AS type,
         {trim_null_sql('title')} AS title, {trim_null_sql('director')} AS director,
         {trim_null_sql('"cast"')} AS "cast", {trim_null_sql('country')} AS country,
         {trim_null_sql('date_added')} AS d, release_year, {trim_null_sql('rating')} AS rating,
         {trim_null_sql('duration')} AS duration, {trim_null_sql('listed_in')} AS listed_in,
         {trim_null_sql('description')} AS description
  FROM ({DEDUPLICATED_RAW_SQL})
), parsed AS (
  SELECT *, {DATE_SQL} AS date_added FROM trimmed
)
SELECT row_id, show_id, type, title, director, "cast", country, date_added, release_year, rating,
       duration, listed_in, description,
       CAST(year(date_added) AS INTEGER) AS year_added,
       strftime(date_added, '%B') AS month_added,
       TRY_CAST(nullif(regexp_extract(duration, '(\\d+)\\s*(\\w+)', 1), '') AS INTEGER) AS duration_value,
       nullif(regexp_extract(duration, '(\\d+)\\s*(\\w+)', 2), '') AS duration_unit,
       list_transform(string_split(listed_in, ','), lambda x: {strip_sql('x')}) AS genres
FROM parsed
"""

SERVING_TABLE_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
kept AS (
  SELECT row_id, show_id, type, title, coalesce(director, 'Unknown') AS director,
         coalesce("cast", '') AS "cast", coalesce(country, 'Unknown') AS country, date_added,
         release_year, coalesce(rating, 'Not Rated') AS rating, duration,
         coalesce(listed_in, '') AS listed_in, coalesce(description, '') AS description,
         year_added, month_added, duration_value, duration_unit, genres
  FROM clean WHERE title IS NOT NULL
)
SELECT row_id, show_id, type, title, director, "cast", country, date_added, release_year, rating,
       duration, listed_in, description,
       coalesce(year_added::DOUBLE, (SELECT median(year_added::DOUBLE) FROM kept)) AS year_added,
       month_added,
       coalesce(duration_value::DOUBLE, (SELECT median(duration_value::DOUBLE) FROM kept)) AS duration_value,
       duration_unit, genres,
       CASE WHEN {strip_sql('listed_in')} = '' THEN 'Unknown'
            ELSE {strip_sql("split_part(listed_in, ',', 1)")} END AS primary_genre,
       {strip_sql("split_part(country, ',', 1)")} AS primary_country,
       CASE WHEN director = 'Unknown' THEN 0 ELSE 1 END AS director_known
FROM kept
"""

