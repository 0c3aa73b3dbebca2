"""Quality classifier: histogram gradient-boosted trees over document statistics.

Spark computes the statistics of every whole text once. The trees are fitted on a bounded
sample of labelled rows and flattened into arrays, so that scoring a batch of documents is a
few numpy look-ups per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorframe.llm.language import fold_of
from motorframe.llm.tables import stored
from motorframe.llm.text_bytes import blocks, shingles, text_buffer, word_hashes

SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 32
LEARNING_RATE, RIDGE, LEAST_ROWS = 0.15, 1.0, 5
GOOD = 0.3

#: Groups of bytes whose shares describe a text. Bytes in no group count as "other".
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,",
    b";:'\"()-",
    b"!",
    b"?",
    b"#$%&*@",
    b"|",
    b"/\\_<>{}[]=+~^`",
    bytes(range(128, 256)),
)
GROUP_OF = np.full(256, len(BYTE_GROUPS), np.int64)
for _number, _group in enumerate(BYTE_GROUPS):
    GROUP_OF[list(_group)] = _number
GROUPS = len(BYTE_GROUPS) + 1


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: log sizes, byte shares, word length, words per line, and shares of
    distinct words and distinct three-word runs, which fall when passages repeat."""
    texts = len(offsets) - 1
    lengths = np.diff(offsets)
    counts = np.zeros((texts, GROUPS))
    if texts == 1:
        for at in range(0, len(data), 1 << 21):
            counts[0] += np.bincount(GROUP_OF[data[at : at + (1 << 21)]], minlength=GROUPS)
    else:
        owner = np.repeat(np.arange(texts) * GROUPS, lengths)
        counts += np.bincount(owner + GROUP_OF[data], minlength=texts * GROUPS).reshape(texts, GROUPS)
    words, starts = word_hashes(data, offsets)
    size = np.diff(starts)
    distinct = np.ones((texts, 2))
    for row in np.flatnonzero(size):
        own = words[starts[row] : starts[row + 1]]
        runs = max(1, len(own) - 2)
        distinct[row] = len(np.unique(own)) / len(own), len(shingles(own, 3)) / runs
    solid = lengths - counts[:, 3] - counts[:, 4]
    return np.column_stack(
        [
            np.log1p(lengths),
            np.log1p(size),
            solid / np.maximum(size, 1),
            size / (counts[:, 4] + 1),
            counts / np.maximum(lengths, 1)[:, None],
            distinct,
        ]
    ).astype(np.float32)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (array of floats) for every row; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for first, last in blocks(offsets):
                part = statistics(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                ends = np.arange(0, part.size + 1, part.shape[1], dtype=np.int32)
                rows = pa.ListArray.from_arrays(pa.array(ends), pa.array(part.ravel()))
                ids = batch.column("doc_id").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, rows], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, stats array<float>")


@dataclass
class Trees:
    """Complete binary trees, one row each: node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1. All rows go down one level of a tree at a time."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boost ``trees`` regression trees on the logistic loss, with splits chosen on histograms.

    Without rows, or with labels of one kind only, the score is the same for every text.
    """
    inner, width = (1 << depth) - 1, rows.shape[1]
    rate = (labels.sum() + 0.5) / (len(labels) + 1.0)
    start = float(np.log(rate / (1 - rate)))
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32)
    bins = np.stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(width)])
    total = np.full(len(rows), start)
    built = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            sums = np.empty((3, width, nodes, BINS))
            for f in range(width):
                place = (node - first) * BINS + bins[f]
                for k, what in enumerate((slope, bend, None)):
                    sums[k, f] = np.bincount(place, what, nodes * BINS).reshape(nodes, BINS)
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            right = whole - left
            gain = left[0] ** 2 / (left[1] + RIDGE) + right[0] ** 2 / (right[1] + RIDGE)
            gain -= whole[0] ** 2 / (whole[1] + RIDGE)
            gain[(left[2] < LEAST_ROWS) | (right[2] < LEAST_ROWS)] = 0
            gain = gain[..., :-1].transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(nodes), best] > 1e-9
            feature[first : first + nodes] = best // (BINS - 1)
            threshold[first : first + nodes] = np.where(split, edges[best // (BINS - 1), best % (BINS - 1)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        place = node - inner
        leaf = np.bincount(place, slope, inner + 1) / (np.bincount(place, bend, inner + 1) + RIDGE) * LEARNING_RATE
        total += leaf[place]
        built.append((feature, threshold, leaf))
    return Trees(*(np.array(part) for part in zip(*built)), start)


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on ``labels.quality`` of about ``sample_rows`` rows at most, chosen by a hash of ``doc_id``."""
    known = labels.where("quality is not null").select("doc_id", "quality")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("labels")), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = known.where(draw < min(1.0, sample_rows / max(1, known.count())))
    rows = statistics.join(sample, "doc_id").orderBy("doc_id").select("stats", "quality").toPandas()
    table = np.stack(rows["stats"]) if len(rows) else np.zeros((0, 4 + GROUPS + 2), np.float32)
    return fit_trees(table, rows["quality"].to_numpy(float))


def document_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every document with trees that have not seen the held-out fold.

    Returns ``doc_id, held_out, score, predicted`` for every row of ``docs``. Only the text
    enters a score; null and empty texts are scored as texts of length 0.
    """
    fold = F.coalesce(fold_of("doc_id", folds) == held_out, F.lit(False))
    stats = stored(document_statistics(docs), "document-statistics")
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(stats.where(~fold), labels))

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(rows)) if len(rows) else [], dtype=float)

    scored = stats.select("doc_id", fold.alias("held_out"), score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
