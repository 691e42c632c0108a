"""Ranking helpers that never gather a large group into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, key: str, k: int, n: str = "n", rank: str = "rank",
          partition_by: list[str] | None = None) -> DataFrame:
    """The k rows with the largest n, ties by key ascending, ranked 1..k.

    Without groups this is a global top-k (Spark keeps k rows per task and
    merges them); with groups, row_number is limited on each task before the
    shuffle, so a group never ships more than k rows per task.
    """
    order = [F.col(n).desc(), F.col(key).asc()]
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return counts.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def dense_positions(df: DataFrame, group: str, value: str, name: str = "position",
                    partitions: int | None = None, small: int = 1_000_000) -> DataFrame:
    """Number the distinct (group, value) rows 1, 2, ... per group in
    ascending value order.

    The rows are range-partitioned on (group, value) so a large group (a
    title list, say) is spread over many tasks; each task's rows are
    counted, running offsets are taken over that small table of counts, and
    every row gets offset plus its place inside its task.  The partitioned
    table is checkpointed first so both passes see the same partitions.

    When a count shows at most `small` rows in all, a plain window per group
    is used instead: no group can then be larger than that bound.
    """
    spark = df.sparkSession
    if df.limit(small + 1).count() <= small:
        w = Window.partitionBy(group).orderBy(value)
        return df.select(group, value, F.row_number().over(w).cast("int").alias(name))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(group, value).repartitionByRange(parts, group, value)
              .sortWithinPartitions(group, value)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    blocks = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_mid").alias("_first"))
    w = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # The block table has one row per (group, task): bounded by the number of
    # groups times the partition count, so broadcasting it is safe.
    joined = ranged.join(F.broadcast(blocks.select(group, "_part", "_offset", "_first")),
                         [group, "_part"])
    return joined.select(group, value, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                         .cast("int").alias(name))


# Largest side, in rows, that a join broadcasts after checking its size.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast when a count shows at most max_rows rows;
    otherwise leave it to a shuffle join (with skew handling).  The count
    reads at most max_rows + 1 rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_for(seeds: DataFrame, each: int) -> Callable[[DataFrame], DataFrame]:
    """What marks tables for broadcast that have at most `each` rows for one of
    seeds, if the number of seeds shows that they are small; else it leaves
    them as they are.  The tables themselves aren't counted."""
    most = BROADCAST_ROWS // each
    return F.broadcast if seeds.limit(most + 1).count() <= most else lambda df: df
