"""The operators applied to whole table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import (
    byte_bpe, centroids, near_duplicates, packing, page_text, phrases, piece_bpe, repeated_passages,
    search, token_counts, toxicity)
from reelframe.llm.tokens import vocabulary_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual ranks, to show
    that no byte is lost on the way to ids and back."""
    return byte_bpe.round_trip(table(spark, tables_dir, "documents"),
                               vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it outgrows a 1024-token context."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"),
                                     vocabulary_path("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    pieces = packing.cut_documents(table(spark, tables_dir, "documents"),
                                   vocabulary_path("byte_bpe_50k.json"))
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                       "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(table(spark, tables_dir, "pages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that
    stand anywhere else too."""
    cut = repeated_passages.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, table(spark, tables_dir, "labels"))
    return (toxicity.score(documents, model)
            .select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    documents = table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(documents).select("doc_id", "class_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the whole text of every fiftieth document."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return search.search(documents, documents.filter("doc_id % 50 = 0"))


def piece_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece model."""
    return piece_bpe.round_trip(table(spark, tables_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding."""
    return centroids.cluster(table(spark, tables_dir, "embeddings"))
