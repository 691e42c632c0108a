"""The clean catalog as a saved, reusable stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators.clean import clean_catalog
from reelframe.sources import store

# Bump when the cleaning rules change, so older saved tables are not reused.
CLEAN_LAYOUT = "clean-v2"


def load_or_clean(spark: SparkSession, raw: DataFrame, clean_base: str) -> DataFrame:
    """Return the clean catalog saved under clean_base, building and saving
    it from `raw` first when no completely written copy exists.

    A stop at any point followed by a rerun gives the same rows: a save that
    did not finish is never committed, so it is never read.
    """
    saved = store.load(spark, clean_base)
    if saved is not None:
        return saved
    store.save(clean_catalog(raw), clean_base)
    return store.load(spark, clean_base)
