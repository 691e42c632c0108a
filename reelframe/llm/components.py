"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.saved import dropped, saved


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every linked node; label is the component's least node.

    Links (a, b) have no direction.  Each pass hangs a node's neighbours on
    its least neighbour, first the greater ones, then the smaller ones, until
    every component is one star.  Tables are written between passes; a node
    with very many links is split by adaptive joins.
    """
    stars = saved(_small_star(links.select("a", "b").filter("a <> b")), "links")
    before = None
    while (now := _state(stars)) != before:
        following = saved(_small_star(_large_star(stars)), "links")
        dropped(stars)
        stars, before = following, now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())


def _state(links: DataFrame) -> tuple:
    """Changes whenever the links do."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
