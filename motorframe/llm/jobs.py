"""The corpus operators with production settings, applied to the tables of a folder.

Every function takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorframe.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    passages,
    quality,
    sharding,
    token_counts,
    vector_search,
    warc,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with equal texts in one shard."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=40)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to dictionary-compressed archives and list what they hold."""
    return warc.archived_pages(table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed in as few sequences of 4,096 as possible."""
    return packing.packed_documents(table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts.token_counts(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the newest document, with the largest id, stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"), keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mixing.mixed_sources(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learnt from the labelled ones."""
    return quality.document_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages of 400 bytes or more that other places repeat."""
    return passages.passage_digests(passages.without_repeats(table(spark, folder, "documents")))
