"""Readers of the catalog's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe import schema as S

_DECLARED = {
    "catalog_raw": S.RAW_SCHEMA,
    "seed_lists": S.SEED_SCHEMA,
    "scoring_requests": S.REQUEST_SCHEMA,
    "type_predictions": S.PREDICTION_SCHEMA,
    "stop_terms": S.STOP_TERM_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference)."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def read_raw_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_raw")
