"""Near-duplicate groups of documents by circulant MinHash and exact verification.

A document is its set of distinct word shingles. Two permutations give all coordinates of its
signature: the first scatters the shingles, and the second, shifted circularly by one more
place for each coordinate, orders them. The smallest value under each shift is a coordinate.
Coordinates are cut into bands, and documents that agree on a band share a bucket.

Candidates are confirmed on their full sets before they count as links. A bucket of near
copies is not expanded into all its pairs:

1. Documents with equal sets form one class and take part once.
2. In each bucket, every class is compared with the bucket's first class. Confirmed links
   give a first set of components.
3. The classes that ever met the same first class are a family. Where a family holds several
   components, the classes outside its largest one are compared with all its members, in
   blocks. So no link between two components is lost, and pairs inside one are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.llm.tables import stored
from motorframe.llm.text_bytes import PLACE, blocks, mixed, shingles, text_buffer, word_hashes

WIDTH = 5
PERCENT = 80
BANDS, BAND_ROWS = 40, 6
#: Members of a family that one task holds, and others that it compares with them.
BLOCK_CLASSES, BLOCK_VISITORS = 256, 512


def permuted(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection on 32-bit numbers."""
    x = x * np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x9E3779B1)
    return x


SHIFTS = np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint32)[:, None]


def signature(items: np.ndarray) -> np.ndarray:
    """Smallest value of the second permutation under each circular shift of the scattered items."""
    scattered = (mixed(items) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(SHIFTS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), 1024):
        np.minimum(least, permuted(scattered[at : at + 1024] + SHIFTS).min(axis=1), out=least)
    return least


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: set size, a 128-bit fingerprint of the set, and a bucket key for each band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            size = np.zeros(batch.num_rows, np.int64)
            prints = np.zeros((2, batch.num_rows), np.uint64)
            least = np.zeros((batch.num_rows, BANDS * BAND_ROWS), np.uint32)
            for first, last in blocks(offsets):
                bounds = offsets[first : last + 1] - offsets[first]
                words, starts = word_hashes(data[offsets[first] : offsets[last]], bounds)
                for row in np.flatnonzero(np.diff(starts)):
                    items = shingles(words[starts[row] : starts[row + 1]], width)
                    size[first + row] = len(items)
                    prints[0, first + row] = mixed(items).sum()
                    prints[1, first + row] = mixed(items ^ PLACE[0]).sum()
                    least[first + row] = signature(items)
            rows = least.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            keys = mixed((rows * PLACE[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + band * PLACE[BAND_ROWS]).view(np.int64)
            ends = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
            buckets = pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, [size, *prints.view(np.int64)]), buckets],
                ["doc_id", "n_shingles", "print_a", "print_b", "buckets"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, print_a long, print_b long, buckets array<long>"
    )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``node`` and its sorted distinct shingles, ``items``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for first, last in blocks(offsets):
                bounds = offsets[first : last + 1] - offsets[first]
                words, starts = word_hashes(data[offsets[first] : offsets[last]], bounds)
                sets = [shingles(words[a:b], width).view(np.int64) for a, b in zip(starts, starts[1:])]
                ends = np.concatenate([[0], np.cumsum([len(items) for items in sets])]).astype(np.int32)
                items = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, last - first), items], ["node", "items"])

    return docs.select("node", "text").mapInArrow(collect, "node long, items array<long>")


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists one after the other, and their bounds."""
    bounds = column.offsets.to_numpy()
    return column.values.to_numpy(), bounds


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets overlap enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (one, one_at), (two, two_at) = lists(batch.column("items_a")), lists(batch.column("items_b"))
            keep = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                both = np.concatenate([one[one_at[row] : one_at[row + 1]], two[two_at[row] : two_at[row + 1]]])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep[row] = 100 * common >= percent * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    first, second = sets.toDF("a", "items_a"), sets.toDF("b", "items_b")
    return pairs.join(second, "b").join(first, "a").select("a", "b", "items_a", "items_b").mapInArrow(
        compare, "a long, b long"
    )


class Block:
    """Some classes of a family, searchable by shingle."""

    def __init__(self, key: list[int]):
        self.key = key
        self.nodes, self.groups, self.sets = [], [], []
        self.items = None

    def add(self, node: int, group: int, items: np.ndarray) -> None:
        self.nodes.append(node)
        self.groups.append(group)
        self.sets.append(items)

    def links(self, group: int, items: np.ndarray, percent: int) -> Iterator[int]:
        """Members of other components that overlap enough with ``items``, one per component."""
        if self.items is None:
            self.sizes = np.array([len(own) for own in self.sets])
            every = np.concatenate(self.sets)
            order = np.argsort(every, kind="stable")
            self.items, self.owner = every[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
            self.groups, self.sets = np.array(self.groups), []
        low, high = np.searchsorted(self.items, items, "left"), np.searchsorted(self.items, items, "right")
        found = high - low
        at = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
        common = np.bincount(self.owner[at], minlength=len(self.sizes))
        near = (100 * common >= percent * (self.sizes + len(items) - common)) & (self.groups != group)
        rows = np.flatnonzero(near)
        for row in rows[np.unique(self.groups[rows], return_index=True)[1]]:
            yield self.nodes[row]


def links_across(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the components that meet in a family.

    ``families`` has ``family, node, component``. Members of a family are dealt over blocks.
    Those outside its largest component visit every block, where they are compared with its
    members. Many visitors are split over copies of the block, so that no task gets all of them.
    """
    counts = families.groupBy("family", "component").agg(F.count("*").alias("n"))
    split = (
        counts.groupBy("family")
        .agg(F.sum("n").alias("members"), F.max("n").alias("most"), F.max_by("component", "n").alias("largest"))
        .where("members > most")
        .select(
            "family",
            "largest",
            F.ceil(F.col("members") / BLOCK_CLASSES).cast("int").alias("blocks"),
            F.ceil((F.col("members") - F.col("most")) / BLOCK_VISITORS).cast("int").alias("copies"),
        )
    )
    # Joining two stored tables lets Spark split a large family between tasks.
    members = families.join(stored(split, "split-families"), "family").join(sets, "node")

    def one_of(parts: str) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(parts)), F.col(parts)).cast("int")

    def each_of(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    residents = members.withColumn("block", one_of("blocks")).withColumn("copy", each_of("copies"))
    residents = residents.withColumn("visits", F.lit(False))
    visitors = members.where(F.col("component") != F.col("largest"))
    visitors = visitors.withColumn("copy", one_of("copies")).withColumn("block", each_of("blocks"))
    columns = ["family", "block", "copy", "visits", "node", "component", "items"]
    dealt = residents.select(columns).union(visitors.withColumn("visits", F.lit(True)).select(columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            values, at = lists(batch.column("items"))
            found = []
            for row, (*key, visits, node, group) in enumerate(
                zip(*(batch.column(name).to_pylist() for name in columns[:-1]))
            ):
                items = values[at[row] : at[row + 1]]
                if block is None or block.key != key:
                    block = Block(key)
                if not visits:
                    block.add(node, group, items.copy())
                elif block.nodes:
                    found += [(node, other) for other in block.links(group, items, percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"]
            )

    return (
        dealt.repartition("family", "block", "copy")
        .sortWithinPartitions("family", "block", "copy", "visits")
        .mapInArrow(compare, "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``a, b`` links: ``node, component``, the smallest node reachable.

    Every round points each node at the smallest component around it, then at that node's own
    component, so paths shorten quickly. Each round is stored in the shared folder. Links and
    labels stay distributed; the driver only learns whether anything changed.
    """
    edges = stored(links.union(links.select(F.col("b"), F.col("a"))).toDF("node", "other").distinct(), "links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        around = (
            edges.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("_near"))
        )
        nearer = labels.join(around, "node").select("node", F.least("component", "_near").alias("_at"), "component")
        onward = labels.select(F.col("node").alias("_at"), F.col("component").alias("_next"))
        changed = stored(
            nearer.join(onward, "_at").select(
                "node", F.least("_at", "_next").alias("component"), (F.least("_at", "_next") < F.col("component")).alias("moved")
            ),
            "components",
        )
        labels = changed.drop("moved")
        if changed.where("moved").isEmpty():
            return labels


def linked_classes(classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` of every class that is linked with another one."""
    members = classes.select(F.explode("buckets").alias("bucket"), F.col("class").alias("node"), "n_shingles")
    first = members.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("first"), F.count("*").alias("n"))
    families = stored(
        members.join(first.where("n > 1"), "bucket")
        .select(F.col("first.node").alias("family"), "node", "n_shingles", F.col("first.n_shingles").alias("first_size"))
        .distinct(),
        "families",
    )
    needed = families.select("node").distinct().hint("merge")  # grows with the corpus, so it is never broadcast
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(needed, "node", "left_semi")
    sets = stored(shingle_sets(texts, width), "shingle-sets")

    # Sets whose sizes differ too much cannot overlap enough.
    alike = F.least("n_shingles", "first_size") * 100 >= F.greatest("n_shingles", "first_size") * percent
    pairs = families.where(alike & (F.col("node") > F.col("family"))).select(
        F.col("family").alias("a"), F.col("node").alias("b")
    )
    links = stored(confirmed(pairs, sets, percent), "near-links")
    placed = families.join(components(links), "node", "left").select(
        "family", "node", F.coalesce("component", "node").alias("component")
    )
    return components(links.union(stored(links_across(stored(placed, "placed"), sets, percent), "cross-links")))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate components of whole documents.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` hundredths of their union. Words are lower-cased (A-Z only). A shorter text is
    one shingle. A text without words, or a null text, has an empty set and no links. Banding
    misses a pair at exactly 80 % with a probability of 5 in a million, and closer pairs more
    rarely still.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the smallest ``doc_id``
    reachable over links, and whether the row is that document. ``doc_id`` must be an integer.
    Rows that repeat one are alike in all columns. An empty table gives an empty result.
    """
    rows = stored(sketches(docs, width), "sketches")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = stored(
        rows.where("n_shingles > 0")
        .groupBy(*prints)
        .agg(F.min("doc_id").alias("class"), F.min_by("buckets", "doc_id").alias("buckets")),
        "classes",
    )
    found = linked_classes(classes, docs, width, percent)
    named = (
        classes.select(*prints, F.col("class").alias("node"))
        .join(found, "node", "left")
        .select(*prints, F.coalesce("component", "node").alias("component_id"))
    )
    return (
        rows.drop("buckets")
        .join(named, prints, "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
