"""Spark session and shared working folders."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that suit every job of the library: adaptive execution re-plans
# joins and partition counts from measured sizes, and skewed join partitions
# are split at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "reelframe", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Lineage cuts and written intermediate tables go there.  On a local master
    with no folder configured, a fresh temporary folder is set; on a cluster
    the setting is required, because a machine-local folder is not shared.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="reelframe-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Output folder of the jobs run over the tables in tables_dir.

    Each input folder gets its own workspace under the shared root, so the
    saved clean catalog of one input is never reused for another.
    """
    location = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(location.encode()).hexdigest()[:16]
    return "/".join([shared_root(spark), "reelframe-work", key, *parts])
