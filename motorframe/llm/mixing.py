"""Mix sources to target weights by weighted sampling without replacement.

A source's target may exceed its size. Whole epochs are taken first: every document as
often as the target allows. The rest comes from Efraimidis-Spirakis sampling: each
document draws an exponential key, divided by its quality weight, and the documents with
the smallest keys fill the remaining budget.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorframe.llm.tables import preceding_total, slice_count, stored
from motorframe.llm.text_bytes import SPACE, blocks, text_buffer

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2.0
#: Weights are told apart by this many steps for each doubling when slices are cut.
WEIGHT_STEPS = 4

#: Bytes of letters and of characters outside ASCII, which running prose consists of.
PROSE = np.zeros(256, bool)
PROSE[ord("A") : ord("Z") + 1] = PROSE[ord("a") : ord("z") + 1] = PROSE[128:] = True


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and its quality weight: the squared share of letters among its non-space bytes."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        size, weight = np.zeros(batch.num_rows, np.int64), np.ones(batch.num_rows)
        for first, last in blocks(offsets):
            part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            solid = ~SPACE[part]
            begins = solid.copy()
            begins[1:] &= ~solid[:-1]
            inner = bounds[bounds < len(part)]
            begins[inner] = solid[inner]
            words, full, prose = (
                np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]) for flags in (begins, solid, PROSE[part])
            )
            size[first:last] = words
            weight[first:last] = np.maximum(prose / np.maximum(full, 1), 0.05) ** 2
        columns = [pa.array(size), pa.array(weight)]
        rest = [batch.column(name) for name in batch.schema.names if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*rest, *columns], [*names, "size", "weight"])


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word targets of sources: ``source, source_size, target``.

    Sources in code-point order, null last, get the weights in turn. Together they share
    ``share`` times all words by weight. No target exceeds ``most`` times its source's
    size; what is cut off goes to the others by weight. Sources are filled in the order in
    which they reach their cap. If the first k are full, the others share the rest at some
    level, and the highest of these levels is the one that holds. There is one row per
    source here, so plain windows will do.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    filled = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    open_ones = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0))) / F.sum("_weight").over(open_ones)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", level)
        .withColumn("target", F.least(F.col("_cap"), F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def uniform(row_id: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the row's identifier and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def key_share(key: Column, weights: Column) -> Column:
    """Share of a source's rows whose key is expected below ``key``.

    ``weights`` lists the source's weights with the share of its rows that have each. The
    result never falls as the key grows, so slices of equal share keep the order of the keys.
    """
    return F.aggregate(weights, F.lit(0.0), lambda total, w: total + w["share"] * (1 - F.exp(-key * w["weight"])))


def mixed_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_EPOCHS,
    seed: int = 7,
    draw_by: str = "doc_id",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken, copies``.

    Sizes are words; a null text has none, and such documents are never taken. ``taken`` is
    ``size * copies``. The document at the edge of a budget is taken when that brings the
    source nearer to its target. Keys depend on the column ``draw_by`` and ``seed``, so reruns
    agree; rows that repeat its value share a key and are ordered by size. An empty table
    gives an empty result.
    """
    rows = docs.select("doc_id", uniform(F.col(draw_by), seed).alias("_draw"), "source", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, _draw double, source string, size long, weight double"
    rows = stored(rows.withColumn("source", F.col("source").cast("string")).mapInArrow(measured, fields), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"), F.count("*").alias("_rows"))
    goals = targets(sizes.drop("_rows"), weights, share, most)

    parts = slice_count(rows.count())
    rows = rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")))
    alike = rows.groupBy("_source", F.round(F.log2("weight") * WEIGHT_STEPS).alias("_step"))
    counts = alike.agg(F.avg("weight").alias("weight"), F.count("*").alias("n"))
    spread = counts.groupBy("_source").agg(F.collect_list(F.struct("weight", "n")).alias("_w"), F.sum("n").alias("_n"))
    shares = F.transform("_w", lambda w: F.struct(w["weight"].alias("weight"), (w["n"] / F.col("_n")).alias("share")))
    drawn = (
        rows.join(stored(spread.select("_source", shares.alias("_weights")), "mix-weights"), "_source")
        .withColumn("_key", -F.log("_draw") / F.col("weight"))
        .withColumn("_part", F.floor(key_share(F.col("_key"), F.col("_weights")) * parts).cast("long"))
        .withColumn("_tie", F.monotonically_increasing_id())
        .drop("_weights")
    )
    drawn = stored(drawn, "mix-keys")
    order = [F.col("_key"), F.col("size"), F.col("_tie")]
    before = preceding_total(drawn, ["_source"], "_part", order, F.col("size"), "_before")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budget = F.col("target") - F.col("_epochs") * F.col("source_size")
    fits = F.col("_before") + F.col("size") / 2 <= F.col("_budget")
    goals = goals.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))).drop("source")
    return (
        before.join(goals, "_source")
        .withColumn("_epochs", epochs)
        .withColumn("_budget", budget)
        .withColumn("_chosen", (F.col("size") > 0) & (F.col("_budget") > 0) & fits)
        .withColumn("copies", (F.col("_epochs") + F.col("_chosen").cast("int")).cast("int"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )
