"""Streams against their batch answers, including a restart from the checkpoint with new files."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from motorframe.plans import jobs
from motorframe.sources.tables import Tables
from tests.helpers import rows_of


def test_stream_listings_equal_batch(spark, sf001):
    assert rows_of(jobs.stream_listings(spark, sf001)) == rows_of(jobs.build_listings(spark, sf001))


def _split_captures(spark, root: str, folder: str) -> tuple[str, str]:
    """Two files of captures, the second holding later arrivals and repeats of earlier rows."""
    caps = Tables(spark, root).captures
    cut = caps.select(F.percentile_approx("received_at", 0.5).alias("m")).first()["m"]
    early = caps.where(F.col("received_at") <= cut)
    late = caps.where(F.col("received_at") > cut).unionByName(early.limit(50))
    early.coalesce(1).write.parquet(f"{folder}/part1")
    late.coalesce(1).write.parquet(f"{folder}/part2")
    return f"{folder}/part1", f"{folder}/part2"
