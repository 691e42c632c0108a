"""Keep the current catalog as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators.clean import clean_lines
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL, DEDUPLICATED_RAW_SQL, REPLACED_RAW_SQL
from reelframe.sources import store

CURRENT_COLUMNS = [*S.CLEAN_COLUMNS, "first_row_id", "n_lines"]


def current_rows(lines: DataFrame) -> DataFrame:
    """One row per show from rows that already carry first_row_id and n_lines.

    The row with the highest row_id is taken whole.  Grouped maxima rather
    than a window, so that a show with very many lines is reduced on each task
    first.
    """
    return lines.groupBy("show_id").agg(
        F.max(F.struct(*S.CLEAN_COLUMNS)).alias("_latest"), F.min("first_row_id").alias("first_row_id"),
        F.sum("n_lines").alias("n_lines")).select("_latest.*", "first_row_id", "n_lines")


def merge_delivery(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Merge delivered catalog lines into the saved current catalog at base.

    Returns the new current catalog: for each show its latest line, the row_id
    of its first one and their number.  Lines already merged, known by their
    row_id, change nothing, so a delivery can be sent again; lines without a
    show_id are left out.  The catalog and the merged row_ids are saved as one
    version, so a stop part way leaves the earlier state.
    """
    path = store.latest(spark, base)
    lines = clean_lines(raw).filter(F.col("show_id").isNotNull())
    new = lines.withColumn("first_row_id", F.col(S.ID)).withColumn("n_lines", F.lit(1).cast("long"))
    merged = lines.select(S.ID)
    if path is not None:
        known = spark.read.parquet(f"{path}/lines")
        new = new.join(known, S.ID, "left_anti").unionByName(spark.read.parquet(f"{path}/current"))
        merged = merged.unionByName(known)
    version, path = store.new_version(base)
    current_rows(new).write.parquet(f"{path}/current")
    merged.distinct().write.parquet(f"{path}/lines")
    store.commit(spark, base, version)
    return spark.read.parquet(f"{path}/current")


# DuckDB statement of the current catalog after all lines, for tests.
CURRENT_CATALOG_SQL = f"""
WITH l AS ({CLEAN_CATALOG_SQL.replace(DEDUPLICATED_RAW_SQL, REPLACED_RAW_SQL)})
SELECT *, min(row_id) OVER s AS first_row_id, count(*) OVER s AS n_lines FROM l WHERE show_id IS NOT NULL
WINDOW s AS (PARTITION BY show_id) QUALIFY row_id = max(row_id) OVER s
"""
