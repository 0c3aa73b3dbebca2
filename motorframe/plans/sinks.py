"""Sinks: idempotent listing tables, the JSON wire shape, and a keyed merge."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorframe.functions.text import utc_iso
from motorframe.session import ensure_checkpoint_dir
from motorframe.sources.captures import utc_day


def write_listings(listings: DataFrame, path: str, batch_id: str) -> None:
    """Write one batch under ``batch_id``, sorted by country so that readers skip other countries.

    Dynamic partition overwrite replaces exactly this batch, so a rerun of it (or a retried
    stream micro-batch) leaves one copy. Country is not a partition: a rerun that moves a
    listing to another country would leave the old copy behind.
    """
    (
        listings.withColumn("batch_id", F.lit(batch_id))
        .sortWithinPartitions("country")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def wire_shape(listings: DataFrame) -> DataFrame:
    """Listings as the export shape: pictures as JSON text, options comma-joined, ISO dates."""
    cols = []
    for f in listings.schema.fields:
        c = F.col(f.name)
        if f.name == "picture_list":
            c = F.to_json(c)
        elif f.name == "vehicle_options":
            c = F.array_join(c, ",")
        elif f.dataType.typeName() == "timestamp":
            c = utc_iso(c)
        elif f.dataType.typeName() == "decimal":
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return listings.select(*cols)


def export_json(listings: DataFrame, path: str) -> None:
    """JSON lines, null fields omitted."""
    wire_shape(listings).write.mode("overwrite").option("ignoreNullFields", "true").json(path)


# -- keyed merge ---------------------------------------------------------------------------

UPSERT_KEY = ["scraped_from", "country", "scraped_listing_id"]
UPSERT_COLUMNS = UPSERT_KEY + ["capture_id", "vehicle_url", "scraped_date"]
MERGE_DAYS = 31


def newest_per_key(rows: DataFrame) -> DataFrame:
    """One row per listing key: latest scraped_date, ties broken by the largest capture_id."""
    cols = [c for c in UPSERT_COLUMNS if c not in UPSERT_KEY]
    return (
        rows.groupBy(*UPSERT_KEY)
        .agg(F.max_by(F.struct(*cols), F.struct("scraped_date", "capture_id")).alias("r"))
        .select(*UPSERT_KEY, *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def listings_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The keyed table, read with a declared schema, since an empty table has no files to take one from."""
    return spark.read.schema(schema).parquet(path).select(*UPSERT_COLUMNS)


def merge_by_day(table_path: str, rows: DataFrame, days: int = MERGE_DAYS) -> DataFrame:
    """Merge ``rows`` in batches of whole UTC days, oldest first; returns the table.

    A daily run has one batch. A backfill takes ``days`` at once, because every merge
    rewrites the countries it touches. ``rows`` is read once per batch, so pass a stored table.
    """
    day = F.unix_date(utc_day(F.col("scraped_date")))
    first, last = rows.agg(F.min(day), F.max(day)).first()
    number = F.coalesce(F.floor((day - F.lit(first)) / days), F.lit(0))
    for batch in range(((last or 0) - (first or 0)) // days + 1):
        merge_listings(table_path, rows.where(number == batch))
    return listings_table(rows.sparkSession, table_path, rows.schema)


def merge_listings(table_path: str, batch: DataFrame) -> None:
    """Merge ``batch`` into the keyed table at ``table_path`` (parquet, partitioned by country).

    Only the countries present in the batch are rewritten.  The current rows of
    those partitions are unioned with the batch, reduced to the newest capture per
    key, checkpointed (the partitions being replaced are also being read), and
    written with dynamic partition overwrite.  Taking the newest row is
    idempotent and order-free, so re-applying a batch or applying batches in
    another order gives the same table.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    batch = batch.select(*UPSERT_COLUMNS)
    try:
        current = listings_table(spark, table_path, batch.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = batch
    else:
        touched = F.broadcast(batch.select(F.col("country").alias("touched")).distinct())  # one row per country
        rows = current.join(touched, F.col("country").eqNullSafe(F.col("touched")), "left_semi").unionByName(batch)
    merged = newest_per_key(rows).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("country")
        .parquet(table_path)
    )
