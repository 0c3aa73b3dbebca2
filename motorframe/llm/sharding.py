"""Split a corpus into shards of nearly equal bytes, keeping equal texts in one shard.

The longest-processing-time rule takes groups from the largest to the smallest and
gives each to the shard with the least load, which a heap finds. One heap cannot take
billions of groups, so the rule runs on a bounded list of units:

* every group above a fixed fraction of a shard is a unit of its own. There can only be
  ``shards * LARGE_PER_SHARD`` of them;
* all other groups are hashed into bundles of falling sizes. Coarse bundles carry most
  of the bytes, and the finest ones, placed last, level the shards out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorframe.llm.tables import preceding_total, slice_count, stored

LARGE_PER_SHARD = 1_024
BUNDLE_LEVELS = 16
BUNDLES_PER_LEVEL = 8
ROW_OVERHEAD = 16


def least_loaded(units: Iterable[tuple[str, int]], shards: int) -> dict[str, int]:
    """Give each (name, size) unit, largest first, to the shard with the least load.

    Ties go to the smaller name and the smaller shard, so reruns agree.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(units, key=lambda unit: (-unit[1], unit[0])):
        load, shard = heapq.heappop(heap)
        placed[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def bundle_of(group: str, shards: int):
    """Bundle name of a group key: level 0 gets half of all groups, level 1 a quarter, and so on."""
    draw = F.pmod(F.xxhash64(F.col(group), F.lit("level")), F.lit(1 << BUNDLE_LEVELS))
    level = F.least(F.lit(BUNDLE_LEVELS - 1), F.lit(BUNDLE_LEVELS) - F.length(F.ltrim(F.lit("0"), F.bin(draw))))
    place = F.pmod(F.xxhash64(F.col(group), F.lit("place")), F.lit(shards * BUNDLES_PER_LEVEL))
    return F.concat_ws("/", F.lit("bundle"), level, place)


def balanced_shards(rows: DataFrame, row_id: str, group: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``rows`` is read several times and should be a stored, narrow table. Rows with
    equal ``group`` share a shard; a null group counts as one group. Sizes must not be
    negative. Repeated row ids are allowed and get slots of their own. An empty table
    gives an empty result. A group larger than a shard's fair share makes its shard
    that much larger, since it may not be split.
    """
    rows = rows.withColumn("_group", F.coalesce(F.col(group).cast("string"), F.lit("")))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    groups = rows.groupBy("_group").agg(F.sum(size).alias("_bytes"))
    large = F.col("_bytes") * shards * LARGE_PER_SHARD > F.lit(int(total))
    unit = F.when(large, F.concat(F.lit("group/"), "_group")).otherwise(bundle_of("_group", shards))
    units = groups.groupBy(unit.alias("_unit")).agg(F.sum("_bytes").alias("_bytes"))
    placed = least_loaded(((u, int(b)) for u, b in units.toLocalIterator()), shards)

    spark = rows.sparkSession
    plan = spark.createDataFrame(list(placed.items()), "_unit string, shard int")
    alone = plan.where(F.col("_unit").startswith("group/")).select(
        F.substring("_unit", 7, 1 << 30).alias("_group"), F.col("shard").alias("_own")
    )
    bundled = plan.where(F.col("_unit").startswith("bundle/")).withColumnRenamed("shard", "_shared")
    parts = slice_count(n)
    sharded = (
        rows.join(F.broadcast(alone), "_group", "left")
        .withColumn("_unit", bundle_of("_group", shards))
        .join(F.broadcast(bundled), "_unit", "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
        .withColumn("_tie", F.monotonically_increasing_id())
        .withColumn("_part", F.pmod(F.xxhash64(row_id, "_tie"), F.lit(parts)))  # rows without an id spread as well
        .drop("_unit", "_own", "_shared", "_group")
    )
    sharded = stored(sharded, "shards")
    order = [F.col(row_id), F.col("_tie")]
    return preceding_total(sharded, ["shard"], "_part", order, F.lit(1), "slot").drop("_part", "_tie")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard whole documents by bytes: a row's size is its text in UTF-8 plus a fixed overhead.

    A null text has no bytes, and shares a group with the empty text. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.sha2(text, 256).alias("text_sha256"),
    )
    return balanced_shards(stored(rows, "shard-sizes"), "doc_id", "text_sha256", "size", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
