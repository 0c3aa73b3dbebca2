"""Shared steps of the corpus operators: stored results and running totals that no single task holds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorframe.session import run_folder

ROWS_PER_SLICE = 20_000
LEAST_SLICES = 512
PLACE_BITS = 40

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    The written table cuts the lineage: an executor lost later costs a re-read,
    not a re-run of everything before it.
    """
    path = run_folder(df.sparkSession, name)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noted(paths: list[str]) -> Iterator[None]:
    """Add the folders of all tables that ``stored`` writes in this block to ``paths``."""
    token = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(token)


def discard(spark: SparkSession, paths: list[str], reader: DataFrame) -> None:
    """Delete the noted tables, but for those that ``reader`` still reads, and forget them."""
    needed = reader.inputFiles()
    for path in [path for path in paths if not any(path in file for file in needed)]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        paths.remove(path)


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``_row``, a number that is the same whenever the row is read.

    It is made of the row's file and its place there, so nothing is copied. Only one number for each
    file is broadcast. ``rows`` must come from Parquet files without being joined or repeated; other
    rows are stored first.
    """
    try:
        located = rows.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return numbered(stored(rows, "rows"))
    files = located.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    number = F.shiftleft("_number", PLACE_BITS).bitwiseOR(F.col("_place"))
    return located.join(F.broadcast(files), "_file").withColumn("_row", number).drop("_file", "_place", "_number")


def slice_count(rows: int) -> int:
    """Slices for ``preceding_total``: about ``ROWS_PER_SLICE`` rows each, and enough to spread a small table."""
    return max(LEAST_SLICES, -(-rows // ROWS_PER_SLICE))


def preceding_total(
    df: DataFrame, groups: Sequence[str], part: str, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    A group may hold any share of the table, so it is never ordered in one task.
    ``part`` numbers slices of the group in their order. Rows are summed inside
    their slice, and a small table of slice totals supplies what came before it.
    The group columns and ``part`` must not be null, ``order`` must be total, and
    ``df`` is read twice, so pass a stored table.
    """
    keys = [*groups, part]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    slices = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_slice"))
        .select(*keys, F.coalesce(F.sum("_slice").over(ahead), zero).alias("_ahead"))
    )
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), zero))
        .join(slices, keys)
        .withColumn(name, F.col("_ahead") + F.col("_inside"))
        .drop("_ahead", "_inside")
    )
