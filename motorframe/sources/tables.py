"""Declared schemas of the crawl's tables and a reader over a folder of them.

Every table is read with its schema spelled out, never inferred, so a renamed or
retyped column fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CONTEXT = "array<struct<name:string,value:string>>"

SCHEMAS: dict[str, str] = {
    "captures": (
        "capture_id bigint, request_key string, site string, market string, kind string, "
        "url string, status int, content_type string, body string, fetched_at timestamp, "
        f"received_at timestamp, context {CONTEXT}"
    ),
    "requests": (
        "request_key string, parent_key string, site string, market string, kind string, "
        "method string, url string, body string, forced boolean, discovered_at timestamp, "
        f"context {CONTEXT}"
    ),
    "attempts": (
        "attempt_id bigint, request_key string, attempted_at timestamp, outcome string, "
        "http_status int, received_at timestamp"
    ),
    "spec_pairs": (
        "record_key string, item_id bigint, site string, section string, pos int, "
        "label string, value string, unit string"
    ),
    "searches": (
        "search_key string, site string, market string, url_template string, total bigint, "
        "page_size int, first_page int, last_page int, captured_at timestamp"
    ),
    "paints": (
        "fetch_id bigint, make string, model string, year int, pos int, paint_id string, "
        "hex string, name string, fetched_at timestamp"
    ),
    "sites": (
        "site string, market string, source_name string, default_currency string, "
        "default_odometer_unit string, lang string, layout string, group_char string, "
        "decimal_char string, id_rule string"
    ),
    "label_rules": "site string, priority int, match_kind string, pattern string, field string",
    "lexicon": (
        "kind string, site string, field string, match_kind string, priority int, "
        "pattern string, value string"
    ),
    "facets": "site string, market string, facet string, parent string, pos int, value string",
}

# Tables whose size does not grow with the crawl; they are joined by broadcast.
RULE_TABLES = ("sites", "label_rules", "lexicon", "facets")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root`` as ``<root>/<name>.<fmt>``."""
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def spread_scan(scan: DataFrame) -> DataFrame:
    """A scan with at least one partition per core of the session.

    Page bodies are parsed in Python and cost far more per byte than moving
    them, so a small table stored in a few large row groups is spread round-robin
    before any work.  A large table has more file splits than cores and is
    returned unchanged.  Only a plain scan should be passed: counting its
    partitions lists files but runs no job.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return scan.repartition(cores)
    return scan


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).captures``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @cached_property
    def captures(self) -> DataFrame:
        return spread_scan(self._read("captures"))

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("requests")

    @cached_property
    def attempts(self) -> DataFrame:
        return self._read("attempts")

    @cached_property
    def spec_pairs(self) -> DataFrame:
        return self._read("spec_pairs")

    @cached_property
    def searches(self) -> DataFrame:
        return self._read("searches")

    @cached_property
    def paints(self) -> DataFrame:
        return self._read("paints")

    @cached_property
    def sites(self) -> DataFrame:
        return self._read("sites")

    @cached_property
    def label_rules(self) -> DataFrame:
        return self._read("label_rules")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self._read("lexicon")

    @cached_property
    def facets(self) -> DataFrame:
        return self._read("facets")
