"""Prepare a document table for training in four stages.

Each stage takes what its predecessor kept, written as Parquet.  All but the
last return the columns of documents; packing returns where each piece of
each remaining document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm import near_duplicates, packing, repeated_passages, toxicity
from reelframe.llm.queries import table
from reelframe.llm.saved import saved
from reelframe.llm.tokens import vocabulary_path


def _small_batches(spark: SparkSession) -> None:
    """Send 1,000 rows at a time to Python instead of Spark's default of 10,000,
    since whole texts are large rows.  Another setting of the session stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, "1000")


def _split(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns as one, so that no name can clash."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_0"), *(
        c for c in docs.columns if c not in ("doc_id", "text"))).alias("rest"))


def _joined(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs again."""
    return df.select(*(c if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels, doesn't reject."""
    _small_batches(spark)
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    return _joined(toxicity.score(_split(docs), model).filter("predicted = 0"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id,
    then text hash.  A document without an id stays only where none has one."""
    _small_batches(spark)
    # Ids can be missing, so they are compared as two columns that can't.
    key = [F.col("doc_id").isNull().alias("_none"), F.coalesce("doc_id", F.lit(0)).alias("_id"), "_text"]
    kept = (near_duplicates.near_duplicates(docs).select("_group", *key)
            .groupBy("_group").agg(F.min(F.struct("_none", "_id", "_text")).alias("_kept")).select("_kept.*"))
    marked = _split(docs).withColumn("_text", F.xxhash64(F.coalesce("text", F.lit("")))).select("doc_id", "text", "rest", *key)
    # Rows can repeat both id and text.
    equal = Window.partitionBy("_none", "_id", "_text").orderBy(F.xxhash64("rest"))
    only = (marked.join(kept.hint("shuffle_hash"), ["_none", "_id", "_text"], "left_semi")
            .withColumn("_n", F.row_number().over(equal)).filter("_n = 1"))
    return _joined(only, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere too.  All rows stay;
    a document that is nothing but such passages keeps an empty text."""
    _small_batches(spark)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(repeated_passages.whole_characters(F.col("kept")))
    cut = _joined(repeated_passages.remove_repeats(_split(docs)).withColumn("text", text), docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    _small_batches(spark)
    return packing.pack(packing.cut_documents(docs, vocabulary_path("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written and reread."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
