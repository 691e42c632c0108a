"""Saved tables that readers only ever see whole.

Each save writes a new version folder and then a small commit marker naming
it.  A reader takes the newest committed version, so a save that stopped part
way is never read, and a new save replaces the previous one for readers in a
single step.  Nothing is deleted: earlier versions stay until an operator's
retention policy removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Newest committed version seen by this application, per table base.  Saves
# made here update it; versions committed elsewhere are picked up the first
# time a base is read in this application.
_LATEST: dict[tuple[str, str], str] = {}


def _key(spark: SparkSession, base: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, base.rstrip("/")


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def data_path(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/versions/{version}"


def commit(spark: SparkSession, base: str, version: str) -> None:
    """Publish a fully written version."""
    (spark.createDataFrame([(version,)], "version string").coalesce(1)
     .write.json(f"{base.rstrip('/')}/commits/{version}"))
    key = _key(spark, base)
    if key not in _LATEST or _LATEST[key] < version:
        _LATEST[key] = version


def new_version(base: str) -> tuple[str, str]:
    """A fresh (version, folder) pair to write into before commit()."""
    version = _new_version()
    return version, data_path(base, version)


def save(df: DataFrame, base: str, fmt: str = "parquet",
         partition_by: list[str] | None = None) -> str:
    """Write df as a new version of the table at base and commit it.

    Returns the folder of the version written.
    """
    version, path = new_version(base)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    commit(df.sparkSession, base, version)
    return path


def latest(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest committed version, or None."""
    key = _key(spark, base)
    if key in _LATEST:
        return data_path(base, _LATEST[key])
    try:
        markers = (spark.read.schema("version string").option("recursiveFileLookup", True)
                   .json(f"{base.rstrip('/')}/commits"))
        row = markers.agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    if row is None or row["v"] is None:
        return None
    _LATEST[key] = row["v"]
    return data_path(base, row["v"])


def load(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    """Read the newest committed version, or None when there is none."""
    path = latest(spark, base)
    if path is None:
        return None
    return spark.read.format(fmt).load(path)


def save_tables(tables: dict[str, DataFrame], base: str, fmt: str = "parquet") -> dict[str, str]:
    """Save several result tables, one versioned folder each, under base."""
    return {name: save(df, f"{base.rstrip('/')}/{name}", fmt) for name, df in tables.items()}
