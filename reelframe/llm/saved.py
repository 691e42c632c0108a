"""Intermediate tables in the folder that all machines share.

A written table cuts the plan: what follows reads files instead of repeating
the work when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelframe.session import shared_root

_MADE: set[str] = set()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/reelframe-llm/{name}-{uuid.uuid4().hex}"
    _MADE.add(path)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.saved_path = path
    return out


def dropped(df: DataFrame) -> None:
    """Remove the folder of a saved table that nothing reads any more.

    Only folders that saved() made in this process are removed.
    """
    path = getattr(df, "saved_path", None)
    if path in _MADE:
        _MADE.discard(path)
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
