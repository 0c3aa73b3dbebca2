"""Exact deduplication by a tree merge of sorted digest runs.

A run is a sorted list of (digest, kept identifier, rows). Runs start as slices of the
input. In each round, ``FAN_IN`` neighbouring runs are exchanged and merged into one, and
every digest keeps its best identifier. A merged run is spread over tasks by digest, so a
task's share stays the same while the number of runs falls to one. A digest with many
copies reaches a merge as at most ``FAN_IN`` rows, however many documents share it.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.llm.tables import stored

FAN_IN = 8
ROUNDS = 2


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does the same, and faster, where all characters are ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def merged_runs(rows: DataFrame, digest: str, length: str, row_id: str, keep: str = "smallest") -> DataFrame:
    """One row per digest and length: ``keep_id`` and ``group_size``.

    ``keep`` says whether the smallest or the largest identifier stays. Every merge
    compares the text's length along with its digest. A null identifier stays only where the
    group has no other. The identifier travels in a struct, which Spark merges in sort order
    instead of holding a hash table.
    """
    best, last = {
        "smallest": (F.min, F.col(row_id).isNull()),
        "largest": (F.max, F.col(row_id).isNotNull()),
    }[keep]
    runs = rows.select(
        F.pmod(F.xxhash64(row_id), F.lit(FAN_IN**ROUNDS)).alias("_run"),
        digest,
        length,
        F.struct(last.alias("last"), F.col(row_id).alias("id")).alias("_best"),
        F.lit(1).cast("long").alias("group_size"),
    )
    runs = sorted_merge(runs, digest, length, best)
    for _ in range(ROUNDS):
        runs = runs.withColumn("_run", F.floor(F.col("_run") / FAN_IN))
        runs = sorted_merge(runs, digest, length, best)
    return runs.select(digest, length, F.col("_best.id").alias("keep_id"), "group_size")


def sorted_merge(runs: DataFrame, digest: str, length: str, best) -> DataFrame:
    """Bring the rows of each run together and keep one row per digest."""
    return runs.groupBy("_run", digest, length).agg(
        best("_best").alias("_best"), F.sum("group_size").alias("group_size")
    )


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Per document: which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z. A null text counts as
    empty. Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row; an
    empty table gives no rows. Rows that repeat a ``doc_id`` are all marked alike, so a
    repeated identifier keeps all its rows. Other columns are not read.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = stored(
        docs.select("doc_id", text.alias("_text")).select(
            "doc_id", F.sha2("_text", 256).alias("text_sha256"), F.octet_length("_text").alias("_bytes")
        ),
        "text-digests",
    )
    groups = merged_runs(rows, "text_sha256", "_bytes", "doc_id", keep)
    return rows.join(groups, ["text_sha256", "_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


#: The same answer in SQL, with the largest identifier kept.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
