"""Saved raw pages in mixed character sets, read as captures.

Files lie in ``<folder>/site=<site>/<capture_id>.<ending>``. A page may name the wrong character set,
so only its bytes and its site's language count: bytes that are valid UTF-8 are UTF-8, since text in
another set hardly ever is. Otherwise the language tells which older set its sites used.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorframe.functions.rules import bounded_broadcast
from motorframe.session import ensure_checkpoint_dir
from motorframe.sources.tables import SCHEMAS

#: Character sets of pages that are not UTF-8, by the site's language. All others used ``WESTERN``.
OLDER_SETS = {"zh": "GBK"}
WESTERN = "ISO-8859-1"

FILES_A_TASK = 20_000
#: Names in one batch of a listing, and bytes of pages in one batch of texts.
LISTED_ROWS = 10_000
BATCH_BYTES = 4 << 20


def decoded(content: bytes, lang: str | None) -> tuple[str, str]:
    """Character set and text of a page's bytes. Bytes that the set does not know become U+FFFD."""
    try:
        return "UTF-8", content.decode("utf-8")
    except UnicodeDecodeError:
        charset = OLDER_SETS.get(lang, WESTERN)
        return charset, content.decode(charset, errors="replace")


def _opened(folder: str) -> tuple[FileSystem, str, str]:
    """The file system of ``folder``, the folder's path in it, and what precedes such a path in a URL."""
    if ":/" not in folder or folder.startswith("file:"):
        return LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", folder)), "file:"
    files, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    root = root.rstrip("/")
    return files, root, folder.rstrip("/").removesuffix(root)


def _listed(batches: Iterator[pa.RecordBatch], folder: str, kind: FileType) -> Iterator[pa.RecordBatch]:
    """The visible entries of ``kind`` at each ``place`` in ``folder``: path, name and time of the last change."""
    files, root, before = _opened(folder)
    for batch in batches:
        for place in batch.column("place").to_pylist():
            found = [f for f in files.get_file_info(FileSelector(f"{root}/{place}".rstrip("/"))) if f.type == kind and f.base_name[0] not in "._"]
            for at in range(0, len(found), LISTED_ROWS):
                part = found[at : at + LISTED_ROWS]
                changed = pa.array([f.mtime_ns // 1000 for f in part], pa.int64()).cast(pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([before + f.path for f in part], pa.string()), pa.array([f.base_name for f in part], pa.string()), changed],
                    ["path", "name", "changed"],
                )


def _read_batches(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Read and decode the files named by ``path``, a few megabytes of pages at a time."""
    files, _, before = _opened(folder)
    for batch in batches:
        pages, size, start = [], 0, 0
        for path, lang in zip(batch.column("path").to_pylist(), batch.column("lang").to_pylist()):
            with files.open_input_stream(path.removeprefix(before)) as page:
                content = page.read()
            pages.append(decoded(content, lang) if content else (None, None))
            size += len(content)
            if size >= BATCH_BYTES:
                yield _with_pages(batch.slice(start, len(pages)), pages)
                pages, size, start = [], 0, start + len(pages)
        if pages:
            yield _with_pages(batch.slice(start), pages)


def _with_pages(batch: pa.RecordBatch, pages: list[tuple[str | None, str | None]]) -> pa.RecordBatch:
    columns = [pa.array([page[part] for page in pages], pa.string()) for part in (0, 1)]
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "charset", "body"])


def list_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """``site, capture_id, path, changed`` of the files in ``folder`` whose name is a number.

    Tasks list the sites' folders and keep the names in the checkpoint folder, so the driver never holds them.
    """
    ensure_checkpoint_dir(spark)
    fields = "path string, name string, changed timestamp"
    top = spark.createDataFrame([("",)], "place string")
    found = top.mapInArrow(lambda b: _listed(b, folder, FileType.Directory), fields).where(F.col("name").startswith("site="))
    places = [row.name for row in found.select("name").collect()]  # one a site
    if not places:
        return spark.createDataFrame([], "site string, capture_id bigint, path string, changed timestamp")
    each = spark.createDataFrame([(place,) for place in places], "place string").repartition(len(places))
    named = F.regexp_extract("path", "/site=([^/]*)/[^/]*$", 1)
    site = F.coalesce(F.try_url_decode(F.replace(named, F.lit("+"), F.lit("%2B"))), named)
    number = F.regexp_extract("name", r"^([0-9]+)(?:\.[^/]*)?$", 1)
    files = each.mapInArrow(lambda b: _listed(b, folder, FileType.File), fields).select(
        F.when(site != "__HIVE_DEFAULT_PARTITION__", site).alias("site"),
        F.nullif(number, F.lit("")).try_cast("bigint").alias("capture_id"), "path", "changed",
    )
    return files.where(F.col("capture_id").isNotNull()).checkpoint()


def read_page_files(spark: SparkSession, folder: str, sites: DataFrame) -> DataFrame:
    """The files of ``folder`` as rows of the captures table, with the ``charset`` each was read in.

    A file has no log entry, so its request key is a fingerprint of its path, and it counts as fetched
    when it was last changed. Empty files, and those whose name is no
    number, are left out. Each task reads thousands of files, since a task or a written file for every few pages
    would cost more than the pages.
    """
    files = list_page_files(spark, folder)
    tasks = max(spark.sparkContext.defaultParallelism, files.count() // FILES_A_TASK)
    known = bounded_broadcast(sites.select("site", "lang", "market"), sites)
    rows = files.repartition(tasks, "path").join(known, "site", "left").select("capture_id", "site", "market", "path", "changed", "lang")
    fields = "capture_id bigint, site string, market string, path string, changed timestamp, charset string, body string"
    is_json = F.col("body").rlike(r"^\s*[\[{]")
    return rows.mapInArrow(lambda b: _read_batches(b, folder), fields).where(F.col("body").isNotNull()).select(
        "capture_id", F.md5("path").alias("request_key"), "site", "market", F.lit("detail").alias("kind"), F.col("path").alias("url"),
        F.lit(200).alias("status"), F.when(is_json, F.lit("application/json")).otherwise(F.lit("text/html")).alias("content_type"),
        "body", F.col("changed").alias("fetched_at"), F.col("changed").alias("received_at"),
        F.lit(None).cast("array<struct<name:string,value:string>>").alias("context"), "charset",
    )


def import_page_files(spark: SparkSession, folder: str, sites: DataFrame, path: str) -> DataFrame:
    """Write the files of ``folder`` as a captures table at ``path`` and read it back."""
    read_page_files(spark, folder, sites).write.parquet(path)
    return spark.read.schema(f"{SCHEMAS['captures']}, charset string").parquet(path)
