"""Captured responses: reading, deduplication, the usable/quarantine split, health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.text import is_blank


def distinct_captures(captures: DataFrame) -> DataFrame:
    """Each capture once: the loader repeats rows only as exact copies of one capture_id."""
    return captures.dropDuplicates(["capture_id"])


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def json_expected(content_type: Column) -> Column:
    return F.coalesce(F.lower(content_type).contains("json"), F.lit(False))


def quarantine_reason(status: Column, content_type: Column, body: Column) -> Column:
    """Why a capture is not usable, or null when it is."""
    blank = is_blank(body)
    bad_json = json_expected(content_type) & F.try_parse_json(body).isNull()
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(blank, F.lit("empty_body"))
        .when(bad_json, F.lit("bad_json"))
    )


def ingest_captures(captures: DataFrame, path: str) -> DataFrame:
    """Write each capture once, with ``usable`` and the quarantine ``reason``, and read the table back.

    The table is partitioned by ``usable``, so readers of usable captures never open
    quarantined ones. This is the one job that shuffles page bodies to drop repeats; the
    written table needs no further deduplication.
    """
    reason = quarantine_reason(F.col("status"), F.col("content_type"), F.col("body"))
    tagged = distinct_captures(captures).withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    tagged.write.partitionBy("usable").parquet(path)
    return captures.sparkSession.read.schema(tagged.schema).parquet(path)


def usable_captures(captures: DataFrame) -> DataFrame:
    """The captures without a quarantine reason, repeated rows included.

    For consumers whose keyed results do not change with exact copies, so that page
    bodies need no shuffle.
    """
    return captures.where(quarantine_reason(F.col("status"), F.col("content_type"), F.col("body")).isNull())


def capture_health_by_site(captures: DataFrame) -> DataFrame:
    """Daily crawl health per site (UTC day of fetched_at)."""
    blank_body = is_blank(F.col("body"))
    caps = distinct_captures(
        captures.select("capture_id", "site", "status", blank_body.alias("blank"), "fetched_at", "received_at")
    )
    st = F.col("status")
    blank = F.col("blank")
    late = F.col("received_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    return caps.groupBy("site", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count("*").alias("captures"),
        F.count_if((st == 200) & ~blank).alias("ok"),
        F.count_if(st.isNotNull() & (st != 200)).alias("http_errors"),
        F.count_if(st.isNull()).alias("no_response"),
        F.count_if((st == 200) & blank).alias("empty"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )
