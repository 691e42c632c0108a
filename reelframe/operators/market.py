"""Reports and suggestions from the lists that titles carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.functions import split_tags
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL

NO_VALUES = ("", S.UNKNOWN, S.NOT_GIVEN)


def listed(c: str) -> Column:
    """The distinct values of a comma-joined field, none for a missing one."""
    return F.filter(F.array_distinct(F.coalesce(split_tags(c), F.array())), lambda x: ~x.isin(*NO_VALUES))


def market_report(clean: DataFrame) -> DataFrame:
    """One row per production country: titles, movies, shows, coproductions,
    top_genre and top_genre_titles.

    A title counts once for each of its countries, wherever they stand in its
    list.  The top genre is the one that most of a country's titles carry, of
    equal ones the first in code-point order.
    """
    countries = listed("country")
    genres = F.filter(F.array_distinct(F.coalesce("genres", F.array())), lambda g: g != "")
    rows = clean.select("type", genres.alias("genres"), F.size(countries).alias("n"), F.explode(countries).alias("country"))
    counts = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(F.col("type") == S.MOVIE).alias("movies"),
        F.count_if(F.col("type") == S.SHOW).alias("shows"), F.count_if(F.col("n") > 1).alias("coproductions"))
    top = (rows.select("country", F.explode("genres").alias("genre")).groupBy("country", "genre").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("country").agg(F.min(F.struct((-F.col("n")).alias("less"), "genre")).alias("top")))
    return counts.join(top, "country", "left").select(
        "country", "titles", "movies", "shows", "coproductions", F.col("top.genre").alias("top_genre"),
        F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_genre_titles"))


def metadata_suggestions(clean: DataFrame) -> DataFrame:
    """(row_id, field, suggestion, votes, voters): a country or director for
    titles that lack one, from the other titles of their cast.

    Each person votes for the value that most titles with that person have; a
    person whose first place is shared, or who has no value, doesn't vote.
    The value with the most votes is suggested; a tie gives no row.
    """
    people = clean.select(S.ID, F.explode(listed("cast")).alias("person"),
                          *(listed(c).alias(c) for c in ("country", "director")))
    by_field = people.unpivot([S.ID, "person"], ["country", "director"], "field", "given")

    def winners(df: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
        """The value with the greatest n per key, where it is the only one."""
        sizes = df.groupBy(*keys, n).agg(F.count(F.lit(1)).alias("_same"), F.max(value).alias(value))
        return sizes.groupBy(*keys).agg(F.max(F.struct(n, "_same", value)).alias("_b")).filter("_b._same = 1").select(
            *keys, F.col(f"_b.{value}").alias(value), F.col(f"_b.{n}").alias(n))

    known = by_field.select("person", "field", F.explode("given").alias("value")).groupBy("person", "field", "value").agg(
        F.count(F.lit(1)).alias("titles"))
    votes = winners(known, ["person", "field"], "value", "titles").drop("titles")
    cast = by_field.filter(F.size("given") == 0).select(S.ID, "person", "field").join(votes, ["person", "field"])
    counted = cast.groupBy(S.ID, "field", "value").agg(F.count(F.lit(1)).alias("votes"))
    voters = counted.groupBy(S.ID, "field").agg(F.sum("votes").alias("voters"))
    return winners(counted, [S.ID, "field"], "value", "votes").join(voters, [S.ID, "field"]).select(
        S.ID, "field", F.col("value").alias("suggestion"), "votes", "voters")


# DuckDB statements of the same results, for tests.

_PARTS = ("list_distinct(list_filter(list_transform(string_split(coalesce({0}, ''), ','), lambda x: trim(x, chr(9) || chr(10) || chr(13) || ' ')),"
          " lambda x: x NOT IN ('', 'Unknown', 'Not Given')))")

MARKET_REPORT_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL}),
l AS (SELECT type, genres, {_PARTS.format("country")} AS places FROM c),
r AS (SELECT type, genres, len(places) AS n, unnest(places) AS country FROM l),
g AS (SELECT country, genre, count(*) AS n FROM (SELECT country, unnest(list_distinct(genres)) AS genre FROM r) WHERE genre <> '' GROUP BY ALL),
t AS (SELECT country, genre, n FROM g QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, genre) = 1)
SELECT country, count(*) AS titles, count(*) FILTER (type = 'Movie') AS movies, count(*) FILTER (type = 'TV Show') AS shows,
       count(*) FILTER (r.n > 1) AS coproductions, any_value(t.genre) AS top_genre, coalesce(any_value(t.n), 0) AS top_genre_titles
FROM r LEFT JOIN t USING (country) GROUP BY country
"""

METADATA_SUGGESTIONS_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL}),
l AS (SELECT row_id, unnest({_PARTS.format('"cast"')}) AS person, {_PARTS.format("country")} AS country, {_PARTS.format("director")} AS director FROM c),
f AS (SELECT row_id, person, 'country' AS field, country AS given FROM l UNION ALL SELECT row_id, person, 'director', director FROM l),
k AS (SELECT person, field, value, count(*) AS n FROM (SELECT person, field, unnest(given) AS value FROM f) GROUP BY ALL),
v AS (SELECT person, field, value FROM k
      QUALIFY n = max(n) OVER (PARTITION BY person, field) AND count(*) OVER (PARTITION BY person, field, n) = 1),
s AS (SELECT row_id, field, value, count(*) AS votes FROM f JOIN v USING (person, field) WHERE len(given) = 0 GROUP BY ALL)
SELECT row_id, field, value AS suggestion, votes, CAST(sum(votes) OVER (PARTITION BY row_id, field) AS BIGINT) AS voters FROM s
QUALIFY votes = max(votes) OVER (PARTITION BY row_id, field) AND count(*) OVER (PARTITION BY row_id, field, votes) = 1
"""
