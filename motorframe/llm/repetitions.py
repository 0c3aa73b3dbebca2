"""Find stretches of text that repeat a few words over and over, and collapse them.

A run is a stretch of words that repeats with some period at least four times over. The method is
internal pattern matching. For periods from 2^k up to 2^(k+1), the text is cut into blocks of 2^k
words, and every run holds a whole block that occurs again one period later. So each block asks
where it occurs next in the window of that length ahead of it:

* the suffix array has all occurrences of a block side by side;
* a wavelet tree over it finds the next one from a given place on (range successor).

One occurrence gives the period. Several overlap, so they form a progression: the block then stands
in a smaller repetition, and the distance between the ends of that repetition and of its next copy
is the period. Candidates are extended to both sides by comparing ranks of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorframe.llm.text_bytes import EXACT_CODE, PLACE, blocks, mixed, text_buffer, word_hashes

LEAST_WORDS, LEAST_TIMES = 6, 4
NONE = 1 << 62
RUNS = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Finds the smallest value from ``x`` on among the values in a range of places, for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.size, self.levels = len(values), []
        for bit in reversed(range(int(self.size).bit_length())):
            zero = (values >> bit & 1) == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)])))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The values found, or ``NONE``."""
        smaller, a, b = np.zeros(len(x), np.int64), low, high
        for bit, zeros in self.levels:
            one = (x >> bit & 1) == 1
            za, zb = zeros[a], zeros[b]
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = smaller < high - low
        rank, a, b, value = np.where(found, smaller, 0), low, high, np.zeros(len(x), np.int64)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = rank - np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
            value |= one.astype(np.int64) << bit
        return np.where(found, value, NONE)


class Suffixes:
    """Suffix array of ``words``, whose first and last element must occur nowhere else.

    ``ranks[k]`` holds, for each place, how many blocks of 2^k words are smaller than the one there.
    ``ends[k]`` adds the number of equal ones, for every block at a multiple of its length.
    """

    def __init__(self, words: np.ndarray):
        self.ranks, self.ends = [], []
        keys = words
        while True:
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            sizes = np.diff(new, append=len(keys))
            rank = np.empty(len(keys), np.int64)
            rank[order] = np.repeat(new, sizes)
            length = 1 << len(self.ranks)
            end = np.zeros(len(keys), np.int64)
            end[new] = new + sizes
            self.ranks.append(rank)
            self.ends.append(end[rank[::length]])
            if len(new) == len(keys):
                self.array = order
                return
            behind = np.zeros(len(keys), np.int64)
            behind[:-length] = rank[length:]
            keys = rank * len(keys) + behind

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        found = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank = self.ranks[level]
            found += (rank[a + found] == rank[b + found]).astype(np.int64) << level
        return found

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``."""
        found = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank, one, two = self.ranks[level], a - found - (1 << level), b - found - (1 << level)
            same = (np.minimum(one, two) >= 0) & (rank[np.maximum(one, 0)] == rank[np.maximum(two, 0)])
            found += same.astype(np.int64) << level
        return found


def runs(words: np.ndarray) -> np.ndarray:
    """All runs as rows (start, period, length), sorted. The first and last word must occur once."""
    text = Suffixes(words)
    tree, size, found = WaveletTree(text.array), len(words), []
    for level in range(len(text.ranks) - 1):
        length = 1 << level
        at = np.arange(0, size, length)
        low, high = text.ranks[level][at], text.ends[level]
        again = high - low > 1
        at, low, high = at[again], low[again], high[again]
        first = tree.successor(low, high, np.minimum(at + length, size))
        near = first < at + 2 * length
        at, low, high, first = at[near], low[near], high[near], first[near]
        second = tree.successor(low, high, first + 1)
        period, several = first - at, second < at + 2 * length
        a, b, step = at[several], first[several], (second - first)[several]
        period[several] = b + text.ahead(b, b + step) - a - text.ahead(a, a + step)
        fits = (period > 0) & (at + period < size)
        at, period = at[fits], period[fits]
        before = text.back(at, at + period)
        found.append(np.stack([at - before, period, before + text.ahead(at, at + period) + period]))
    start, period, length = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    kept = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    rows = np.unique(np.stack([start, length, period])[:, kept], axis=1)
    # A stretch also repeats at multiples of its smallest period.
    smallest = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])[: rows.shape[1]]
    start, length, period = rows[:, smallest]
    return np.stack([start, period, length], axis=1)[np.lexsort([period, start])]


def suspects(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Texts in which four neighbouring words occur twice, as they do in every run."""
    if len(words) < 5:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    four = text.astype(np.uint64)
    for step in range(4):
        four[:-3] = mixed(four[:-3] + words[step : len(words) - 3 + step] * PLACE[step])
    inside = np.flatnonzero(text[:-3] == text[3:])
    order = inside[np.argsort(four[inside])]
    return np.unique(text[order[1:][four[order[1:]] == four[order[:-1]]]])


def text_runs(words: np.ndarray, starts: np.ndarray) -> dict[int, np.ndarray]:
    """The runs of every text that has some, by its number. Places count from the text's first word."""
    chosen = suspects(words, starts)
    if not len(chosen):
        return {}
    parts, at = [np.zeros(1, np.int64)], [1]
    names = np.unique(words, return_inverse=True)[1]
    # Words of different texts are told apart, and so are the gaps between texts.
    for place, text in enumerate(chosen.tolist()):
        own = names[starts[text] : starts[text + 1]] + (place * (len(words) + 1) + 1)
        parts += [own, np.array([(place + 1) * (len(words) + 1)])]
        at.append(at[-1] + len(own) + 1)
    found = runs(np.concatenate(parts))
    cuts = np.searchsorted(found[:, 0], at)
    return {
        text: found[cuts[place] : cuts[place + 1]] - [at[place], 0, 0]
        for place, text in enumerate(chosen.tolist())
        if cuts[place] < cuts[place + 1]
    }


def collapsed(text: bytes, found: np.ndarray | None) -> bytes:
    """The words of a text joined by single spaces, without those that a run repeats."""
    words = text.split()
    if found is not None:
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 1], 1)
        np.add.at(change, found[:, 0] + found[:, 2], -1)
        words = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text without their repetitions.

    Words are separated by white space (space and control characters 9 to 13) and numbered from 0.
    A run has at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` times its smallest period, and no
    neighbouring word continues it. Returns ``doc_id, runs, collapsed`` for every row. ``runs`` lists
    start, length and period, sorted by start and period. ``collapsed`` keeps the first period of each
    run and joins words by one space. A null text counts as empty: it has no runs, and an empty
    result. Repeated rows are alike, an empty table gives an empty result, and other columns are not
    read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            texts, lists = [], []
            for first, last in blocks(offsets):
                part = data[offsets[first] : offsets[last]]
                words, starts = word_hashes(part, offsets[first : last + 1] - offsets[first], EXACT_CODE)
                found = text_runs(words, starts)
                for row in range(last - first):
                    own = found.get(row)
                    texts.append(collapsed(data[offsets[first + row] : offsets[first + row + 1]].tobytes(), own))
                    lists.append([] if own is None else [dict(start=s, length=n, period=p) for s, p, n in own.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lists, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One narrow row per text: its number of runs, the one that repeats most often, and checksums.

    Of equally frequent runs the first is taken, then the one with the smallest period.
    """
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.array_max(ranked)["run"])
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
