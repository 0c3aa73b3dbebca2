"""Approximate nearest neighbours by inner product, with balanced posting lists.

A bounded sample is halved again and again into clusters of equal size, and the cluster means
are the centroids. Every vector goes to the list of its nearest centroid; one near a boundary
is also copied to the lists next to it. A query reads the lists whose centroids are within a
ratio of the distance to its nearest one: few for a query inside a cluster, many for one
between clusters. The ratio is fitted so that the sample's own neighbours are found. Centroids
are searched by a graph that links each one with its neighbours and some distant ones.

The sample's vectors in the lists that a query reads bound the score that a result needs, so a
block returns only vectors that can still be among the nearest. Lists are cut into blocks, so
neither a large cluster nor a vector repeated in a third of all rows ends in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorframe.llm.tables import stored

SAMPLE_VECTORS = 20_000
LIST_VECTORS, MOST_LISTS = 1_000, 4_096
BLOCK_VECTORS = 2_048
COPIES, COPY_RATIO = 4, 1.01
LINKS = 12
SOUGHT = 0.96
#: Distances closer than this are equal; a repeated vector can be a centroid itself.
SLACK = 1e-6


@dataclass
class Centroids:
    """Centroids and their graph. Vectors get one more coordinate, which brings all to the same
    norm, so that the largest inner product is the smallest distance."""

    points: np.ndarray
    links: np.ndarray
    norm: float
    ratio: float = 1.0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) / self.norm

    def as_queries(self, vectors: np.ndarray) -> np.ndarray:
        length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        return np.column_stack([vectors / length, np.zeros(len(vectors))])

    def distances(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to all centroids within ``ratio`` of each point's nearest; the rest may be infinite.

        The search starts at the first centroid and follows the links of every centroid that is
        within the ratio so far, until none is left.
        """
        far = np.full((len(points), len(self.points)), np.inf)
        opened = np.zeros(far.shape, bool)
        far[:, 0] = np.sqrt(((points - self.points[0]) ** 2).sum(axis=1))
        while True:
            rows, nodes = np.nonzero((far <= ratio * far.min(axis=1, keepdims=True) + SLACK) & ~opened)
            if not len(rows):
                return far
            opened[rows, nodes] = True
            fresh = np.zeros(far.shape, bool)
            fresh[np.repeat(rows, self.links.shape[1]), self.links[nodes].ravel()] = True
            rows, nodes = np.nonzero(fresh & np.isinf(far))
            for at in range(0, len(rows), 1 << 16):
                r, c = rows[at : at + (1 << 16)], nodes[at : at + (1 << 16)]
                far[r, c] = np.sqrt(((points[r] - self.points[c]) ** 2).sum(axis=1))

    def homes(self, points: np.ndarray) -> list[np.ndarray]:
        """Lists that hold each vector: the nearest, and up to ``COPIES`` in all near a boundary."""
        far = self.distances(points, COPY_RATIO)
        order = np.argsort(far, axis=1, kind="stable")[:, :COPIES]
        near = np.take_along_axis(far, order, 1)
        return [lists[keep] for lists, keep in zip(order, near <= COPY_RATIO * near[:, :1] + SLACK)]

    def probes(self, points: np.ndarray, held: np.ndarray, least: int) -> np.ndarray:
        """Whether each query reads each list.

        ``held`` counts vectors known to be in each list. Where the lists within the ratio hold
        fewer than ``least`` of them, the next nearest lists are read too.
        """
        far = self.distances(points, self.ratio)
        reads = far <= self.ratio * far.min(axis=1, keepdims=True) + SLACK
        for row in np.flatnonzero(reads @ held < least):
            order = np.argsort(((self.points - points[row]) ** 2).sum(axis=1), kind="stable")
            reads[row, order[np.cumsum(held[order]) - held[order] < least]] = True
        return reads


def halved(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut ``points`` into ``parts`` clusters of equal size and return their means."""
    if parts == 1:
        return [points.mean(axis=0)]
    centre = points.mean(axis=0)
    one = points[((points - centre) ** 2).sum(axis=1).argmax()]
    two = points[((points - one) ** 2).sum(axis=1).argmax()]
    share = parts // 2 * len(points) // parts
    for _ in range(8):
        order = np.argsort(((points - one) ** 2).sum(axis=1) - ((points - two) ** 2).sum(axis=1), kind="stable")
        one, two = points[order[:share]].mean(axis=0), points[order[share:]].mean(axis=0)
    return halved(points[order[:share]], parts // 2) + halved(points[order[share:]], parts - parts // 2)


def fit_centroids(sample: np.ndarray, norm: float, lists: int, neighbours: int) -> Centroids:
    """Centroids, their graph, and the ratio at which ``SOUGHT`` of the sample's neighbours are read."""
    found = Centroids(np.zeros((0, 0)), np.zeros((0, 0), int), norm)
    points = found.lifted(sample)
    lists = max(1, min(lists, len(points) // 4))
    means = np.array(halved(points, lists))
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), SLACK)  # a short mean would be near to everything
    found.points = np.unique(np.round(means, 9), axis=0)  # clusters of one repeated vector are one list
    lists = len(found.points)
    apart = ((found.points[:, None] - found.points[None]) ** 2).sum(axis=2) if lists <= 512 else None
    near = np.stack(
        [
            np.argsort(apart[i] if apart is not None else ((found.points - found.points[i]) ** 2).sum(axis=1))[:LINKS]
            for i in range(lists)
        ]
    )
    distant = np.random.default_rng(lists).integers(0, lists, (lists, LINKS))
    chain = (np.arange(lists)[:, None] + 1) % lists  # every centroid can be reached
    found.links = np.column_stack([near, distant, chain])

    distinct = np.unique(sample, axis=0, return_index=True)[1]  # a repeated vector is one trial, not most of them
    trial = np.random.default_rng(len(sample)).permutation(distinct)[:500]
    scores = sample[trial] @ sample.T
    scores[np.arange(len(trial)), trial] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
    far = found.distances(found.as_queries(sample[trial]), np.inf)
    homes = found.homes(points)
    needed = [far[row, homes[other]].min() / max(far[row].min(), SLACK) for row in range(len(trial)) for other in best[row]]
    found.ratio = float(np.quantile(needed, SOUGHT)) * 1.0001 if needed else 1.0
    return found


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a table of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def usable(vector: str) -> Column:
    """No null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded_down(score: np.ndarray) -> np.ndarray:
    """A little less than ``score``, since a matrix product may round equal scores differently."""
    return score - 1e-9 * np.abs(score) - 1e-300


def score_floor(
    queries: np.ndarray, own: np.ndarray, reads: np.ndarray, sample: np.ndarray, ids: np.ndarray, homes: np.ndarray, count: int
) -> np.ndarray:
    """A score that at least ``count`` vectors in the lists a query reads are known to reach."""
    if len(ids) <= count:
        return np.full(len(queries), -np.inf)
    least = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ sample.T
        scores[(own[at : at + 256, None] == ids) | ~reads[at : at + 256, homes]] = -np.inf
        least.append(np.partition(scores, -count, axis=1)[:, -count])
    least = np.concatenate(least)
    return np.where(np.isfinite(least), rounded_down(np.nan_to_num(least)), -np.inf)


class Neighbours:
    """The vectors of one block, against which queries are scored."""

    def __init__(self, key: tuple[int, int]):
        self.key, self.ids, self.rows = key, [], []
        self.table = None

    def best(
        self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, count: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids and scores of the ``count`` best members for each query, ties to the smaller id.

        Members below a query's ``floor`` are left out.
        """
        if self.table is None:
            self.table, self.ids = np.concatenate(self.rows), np.concatenate(self.ids)
            self.rows = []
        for at in range(0, len(queries), 256):
            rough = queries[at : at + 256] @ self.table.T
            for row, scores in enumerate(rough, at):
                scores[self.ids == own[row]] = -np.inf
                near = np.flatnonzero((scores >= floor[row]) & (scores > -np.inf))
                if len(near) > count:
                    near = near[scores[near] >= rounded_down(np.partition(scores[near], -count)[-count])]
                exact = (self.table[near] * queries[row]).sum(axis=1)  # equal vectors get equal scores
                order = np.lexsort((self.ids[near], -exact))[:count]
                yield row, self.ids[near[order]], exact[order]


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, nearest first.

    ``vectors`` has ``vec_id`` (integer) and ``embedding``; ``is_query`` picks the queries among
    its rows, and every other row is a candidate. Returns ``query_id, rank, vec_id, score``: the
    score is the inner product of the original vectors in double precision, and ties go to the
    smaller ``vec_id``. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those of another length than most. Fewer candidates give fewer ranks.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query"))
    rows = stored(rows.where(usable("embedding") & F.col("vec_id").isNotNull()), "usable-vectors")
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = "query_id long, vec_id long, score double"
    if length is None:
        return rows.sparkSession.createDataFrame([], result.replace("query_id long,", "query_id long, rank int,"))
    rows = rows.where(F.size("embedding") == length["length"])
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, norm = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = rows.where(draw < min(1.0, SAMPLE_VECTORS / n)).select("vec_id", "embedding").limit(2 * SAMPLE_VECTORS).toPandas()
    if not len(sample):
        sample = rows.select("vec_id", "embedding").limit(1).toPandas()
    sample = sample.sort_values("vec_id")
    table, ids = np.stack(sample["embedding"]).astype(np.float64), sample["vec_id"].to_numpy()
    centroids = fit_centroids(table, norm, min(MOST_LISTS, -(-n // LIST_VECTORS)), count)
    sample_homes = np.array([lists[0] for lists in centroids.homes(centroids.lifted(table))])
    shared = rows.sparkSession.sparkContext.broadcast((centroids, table, ids, sample_homes))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, sample, sample_ids, sample_homes = shared.value
        step = max(1, (1 << 22) // len(centroids.points))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                table = matrix(batch.column("embedding"))
                homes = centroids.homes(centroids.lifted(table))
                asks = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
                probes, floor = [[] for _ in homes], np.zeros(len(homes))
                if len(asks):
                    own = batch.column("vec_id").to_numpy()[asks]
                    held = np.bincount(sample_homes, minlength=len(centroids.points))
                    reads = centroids.probes(centroids.as_queries(table[asks]), held, count + 1)
                    floor[asks] = score_floor(table[asks], own, reads, sample, sample_ids, sample_homes, count)
                    for row, read in zip(asks, reads):
                        probes[row] = np.flatnonzero(read)
                columns = [pa.array([list(map(int, x)) for x in lists], pa.list_(pa.int32())) for lists in (homes, probes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("embedding"), pa.array(floor), *columns],
                    ["vec_id", "embedding", "floor", "homes", "probes"],
                )

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = stored(
        rows.mapInArrow(assign, f"vec_id long, embedding {kind}, floor double, homes array<int>, probes array<int>"),
        "posting-lists",
    )
    sizes = placed.select(F.explode("homes").alias("list")).groupBy("list").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")
    )  # at most MOST_LISTS rows
    members = placed.select("vec_id", "embedding", "floor", F.explode("homes").alias("list")).join(F.broadcast(sizes), "list")
    members = members.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    queries = placed.select("vec_id", "embedding", "floor", F.explode("probes").alias("list")).join(F.broadcast(sizes), "list")
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["list", "block", "asks", "vec_id", "embedding", "floor"]
    dealt = members.withColumn("asks", F.lit(False)).select(columns).union(
        queries.withColumn("asks", F.lit(True)).select(columns)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            table, ids = matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            lists, blocks, asks, floor = (
                batch.column(name).to_numpy(zero_copy_only=False) for name in (*columns[:3], "floor")
            )
            changes = (np.diff(lists) != 0) | (np.diff(blocks) != 0) | (np.diff(asks.astype(int)) != 0)
            bounds = [0, *(np.flatnonzero(changes) + 1), batch.num_rows] if batch.num_rows else [0]
            found = []
            for a, b in zip(bounds, bounds[1:]):
                key = (lists[a], blocks[a])
                if block is None or block.key != key:
                    block = Neighbours(key)
                if not asks[a]:
                    block.ids.append(ids[a:b])
                    block.rows.append(table[a:b])
                elif block.table is not None or block.rows:
                    for row, near, scores in block.best(table[a:b], ids[a:b], floor[a:b], count):
                        found.append((np.full(len(near), ids[a + row]), near, scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    found = dealt.repartition("list", "block").sortWithinPartitions("list", "block", "asks").mapInArrow(search, result)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()  # copies of a vector in several lists
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
