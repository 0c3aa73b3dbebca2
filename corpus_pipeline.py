"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept, and the folder of the
input tables. Its result is written as Parquet in the shared folder and read again, so a lost
executor costs one stage at most. All stages but the last return the columns of ``documents``.
``doc_id`` may be missing or shared: stages tell rows apart by their place in the stored files.
Tables that a stage writes on its way are deleted once the next one begins, which reads its result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorframe.llm.exact_dedup import exact_duplicates
from motorframe.llm.language import UNDETERMINED, fit_languages, identified
from motorframe.llm.mixing import mixed_sources
from motorframe.llm.near_dedup import near_duplicates
from motorframe.llm.packing import packed_documents
from motorframe.llm.tables import discard, noted, numbered, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the stages of this process wrote on their way and have not deleted yet.
leftovers: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Let ``stage`` delete the leftovers of the one before, whose result is stored by now."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, leftovers, reader=docs)
        with noted(leftovers):
            return stage(spark, docs, sf_dir)

    return run_stage


@tidy
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or between two languages; fill in a missing ``lang``.

    Where no text is labelled, there is no language to learn: all texts with a letter stay as they are.
    """
    own = {name: f"_own_{name}" for name in ("lang_pred", "score", "ambiguous") if name in docs.columns}
    model = fit_languages(docs.withColumn("doc_id", F.xxhash64("doc_id", "text")))  # a sample also where identifiers are missing
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identified(docs.withColumnsRenamed(own), model)
    clear = named.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous"))
    filled = clear.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score", "ambiguous")
    return filled.withColumnsRenamed({kept: name for name, kept in own.items()}).select(docs.columns)


def preference() -> Column:
    """Order in which rows are kept: the smallest ``doc_id`` first, rows without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")


@tidy
def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    rows = numbered(docs)
    groups = exact_duplicates(rows.select(preference().alias("doc_id"), "text"), keep="smallest")
    return rows.join(groups.where("kept").select("doc_id._row"), "_row", "left_semi").select(docs.columns)


@tidy
def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id"
    )
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(preference()).alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


@tidy
def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that every source reaches its target.

    The draw depends on identifier and text, not on the row's number, so reruns agree.
    """
    rows = numbered(docs)
    named = rows.select(F.col("_row").alias("doc_id"), "source", "text", F.xxhash64("doc_id", "text").alias("_draw"))
    copies = mixed_sources(named, draw_by="_draw").where("copies > 0")
    copies = copies.select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies"))
    repeated = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


@tidy
def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all document pieces in sequences of 4,096 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the places of the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    discard(spark, leftovers, reader=docs)
    return docs
