"""Remove long passages that occur more than once, by a distributed merge sort of suffixes.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts somewhere else. Sorting the
suffixes of all texts brings such strings together. Three things keep the sort small:

* **Anchors.** Of every ``STEP`` neighbouring places, the one whose next bytes have the smallest hash
  is an anchor. The choice depends on the text alone, so equal strings have the same anchor, and
  only suffixes that start at anchors are sorted.
* **Known prefixes.** The first ``HEAD`` bytes of a suffix belong to every string with that anchor.
  A suffix whose head occurs once is left out; for the others, the head is one number.
* **Front coding.** Every task sorts its suffixes into a run. An entry holds the length of the prefix
  that it shares with the one before, and the rest. Runs are merged by a loser tree that compares
  these lengths first and never looks at a known prefix again.

The merged order gives the longest common prefixes. The bytes before the anchors are matched in
descending order of these, so each anchor learns how far its repeated strings reach to both sides.
A head that very many different passages share is not merged in one task: its strings are counted
one by one instead, with the same result.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorframe.llm.tables import numbered, stored
from motorframe.llm.text_bytes import EXACT_CODE, mixed, text_buffer

LENGTH, STEP = 400, 200
HEAD = LENGTH - STEP + 1
#: Places are ranked by a hash of this many bytes.
GRAM = 12
PIECE = 1 << 19
#: Suffixes with one head that a task merges; beyond that their strings are counted.
CROWD = 10_000
RUN_SUFFIXES, MERGE_SUFFIXES = 200_000, 50_000

_place = np.full(PIECE + LENGTH, 0x9E3779B97F4A7C15, np.uint64)
_place[0] = 1
POWER = np.cumprod(_place)
_place[1:] = pow(0x9E3779B97F4A7C15, -1, 1 << 64)
INVERSE = np.cumprod(_place)


def anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Anchors of texts that stand one after the other in ``data``, as columns of an array.

    Rows: text, place in it, bytes before it and behind its head that belong to its strings, and a
    hash of the head.
    """
    found = [np.zeros((4, 0), np.int64)]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for start in range(int(offsets[0]), int(offsets[-1]), PIECE):
        part = data[start : min(start + PIECE + LENGTH - 1, int(offsets[-1]))]
        begins = np.arange(start, min(start + PIECE, start + len(part)))
        begins = begins[begins + LENGTH <= ends[begins - offsets[0]]] - start
        if not len(begins):
            continue
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(EXACT_CODE[part] * POWER[: len(part)])])
        size = len(part) - GRAM + 1
        least = mixed((sums[GRAM:] - sums[:-GRAM]) * INVERSE[:size])
        least = (least & ~np.uint64((1 << 20) - 1)) | np.arange(size, dtype=np.uint64)
        width = 1
        while width < STEP:
            shift = min(width, STEP - width)
            least = np.minimum(least[:-shift], least[shift:])
            width += shift
        at = (least[begins] & np.uint64((1 << 20) - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = begins[np.append(new[1:], len(at)) - 1]
        at, first = at[new], begins[new]
        head = mixed((sums[at + HEAD] - sums[at]) * INVERSE[at]).view(np.int64)
        found.append(np.stack([at + start, first + start, last + start, head]))
    at, first, last, head = np.concatenate(found, axis=1)
    if not len(at):
        return np.zeros((5, 0), np.int64)
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))  # an anchor may lie between two pieces
    last = last[np.append(new[1:], len(at)) - 1]
    at, first, head = at[new], first[new], head[new]
    text = np.searchsorted(offsets, at, "right") - 1
    return np.stack([text, at - offsets[text], at - first, last + LENGTH - at - HEAD, head])


def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of every text, one row each."""
    for batch in batches:
        text, at, back, ahead, head = anchors(*text_buffer(batch.column("text")))
        columns = [batch.column("_row").take(pa.array(text)), *(pa.array(c.astype(np.int32)) for c in (at, back, ahead)), pa.array(head)]
        yield pa.RecordBatch.from_arrays(columns, ["_row", "at", "back", "ahead", "head"])


RUN = (
    "run long, entry int, bucket int, shared int, rest binary, before binary, times int, "
    "places array<struct<_row:long,at:int>>, strings array<binary>"
)


def sorted_run(suffixes: dict[tuple, list], run: int) -> Iterator[pa.RecordBatch]:
    """One task's suffixes in order, front-coded within their bucket. Equal ones share an entry.

    Suffixes in a crowd are not merged. They are left out of the coding, or those behind them could not be read.
    """
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32()]
    kinds += [pa.list_(pa.struct([("_row", pa.int64()), ("at", pa.int32())])), pa.list_(pa.binary())]
    rows, last, previous = [], None, b""
    for entry, (key, places) in enumerate(sorted(suffixes.items())):
        bucket, suffix, before, strings = key
        shared, rest = 0, b""
        if not strings:
            shared = common(suffix, previous) if bucket == last else 0
            last, previous, rest = bucket, suffix, suffix[shared:]
        members = [{"_row": row, "at": at} for row, at in places]
        rows.append((run, entry, bucket, shared, rest, before, len(places), members, strings or None))
        if len(rows) == 5_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], RUN_NAMES)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], RUN_NAMES)


RUN_NAMES = ["run", "entry", "bucket", "shared", "rest", "before", "times", "places", "strings"]


def suffix_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Sorted runs of the suffixes at ``anchors``, a list of each text's anchors with a shared head."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, suffixes, held = TaskContext.get().partitionId() << 24, {}, 0
        for batch in batches:
            for row, text, places in zip(batch.column("_row").to_pylist(), batch.column("text"), batch.column("anchors").to_pylist()):
                data = text.as_py().encode()
                for place in places:
                    at, head = place["at"], place["head"]
                    start, middle, end = at - place["back"], at + HEAD, at + HEAD + place["ahead"]
                    strings = ()
                    if place["crowded"]:
                        strings = tuple(md5(data[i : i + LENGTH]).digest() for i in range(start, end - LENGTH + 1))
                    suffix = head.to_bytes(8, "big", signed=True) + data[middle:end]
                    suffixes.setdefault((head % buckets, suffix, data[start:at], strings), []).append((row, at))
                held += len(places)
                if held >= RUN_SUFFIXES:
                    yield from sorted_run(suffixes, run)
                    run, suffixes, held = run + 1, {}, 0
        yield from sorted_run(suffixes, run)

    return texts.select("_row", "text", "anchors").mapInArrow(cut, RUN)


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while end - known > 1:
        middle = (known + end) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            end = middle
    return known


class LoserTree:
    """Merges sorted runs of ``(shared, suffix, entry)``.

    Every waiting suffix knows how long a prefix it shares with the last one taken. The longer that
    is, the smaller the suffix, so bytes are compared only between equal lengths, and behind them.
    """

    def __init__(self, runs: list[list[tuple[int, bytes, int]]]):
        self.runs = [iter(run) for run in runs]
        self.losers: list = [None] * len(runs)
        self.winner = self.fill(1)

    def pull(self, run: int) -> list | None:
        entry = next(self.runs[run], None)
        return entry and [*entry, run]

    def fill(self, node: int) -> list | None:
        if node >= len(self.runs):
            return self.pull(node - len(self.runs))
        winner, self.losers[node] = self.play(self.fill(2 * node), self.fill(2 * node + 1))
        return winner

    @staticmethod
    def play(a: list | None, b: list | None) -> tuple[list | None, list | None]:
        if a is None or b is None:
            return a or b, None
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        length = common(a[1], b[1], a[0])
        winner, loser = (a, b) if a[1][length : length + 1] <= b[1][length : length + 1] else (b, a)
        loser[0] = length
        return winner, loser

    def __iter__(self) -> Iterator[tuple[int, bytes, int]]:
        while self.winner:
            shared, suffix, entry, run = self.winner
            yield shared, suffix, entry
            challenger, node = self.pull(run), (run + len(self.runs)) // 2
            while node:
                challenger, self.losers[node] = self.play(challenger, self.losers[node])
                node //= 2
            self.winner = challenger


def reaches(shared: list[int], before: list[bytes], behind: list[int], times: list[int]) -> list[tuple[int, int] | None]:
    """How far the repeated strings of each anchor reach before it and behind its head.

    The anchors have one head and are sorted by what follows it. ``shared`` is the common length of
    each with the one before. Neighbours are united from the longest common length down. In each
    union, an anchor's best partner is beside it in the order of the reversed bytes before it.
    """
    found = [(len(text), size) if n > 1 else None for text, size, n in zip(before, behind, times)]
    turned = [text[::-1] for text in before]
    order = sorted(range(len(before)), key=turned.__getitem__)
    place = {at: rank for rank, at in enumerate(order)}
    groups = [[place[at]] for at in range(len(before))]
    for at in sorted(range(1, len(before)), key=lambda at: -shared[at]):
        small, large = sorted((groups[at - 1], groups[at]), key=len)
        for rank in list(small):
            slot = bisect(large, rank)
            for other in large[max(slot - 1, 0) : slot + 1]:
                back = common(turned[order[rank]], turned[order[other]])
                if back + HEAD + shared[at] >= LENGTH:
                    for one in (order[rank], order[other]):
                        most = found[one] or (0, 0)
                        found[one] = max(most[0], back), max(most[1], shared[at])
            large.insert(slot, rank)
        for rank in small:
            groups[order[rank]] = large
        groups[at - 1] = groups[at] = large
    return found


def merged(bucket: pa.Table) -> pa.Table:
    """Merge the runs of a bucket and find how far each entry's repeated strings reach."""
    rows = bucket.sort_by([("run", "ascending"), ("entry", "ascending")]).to_pydict()
    runs, last, suffix = [], None, b""
    for entry, (run, shared, rest) in enumerate(zip(rows["run"], rows["shared"], rows["rest"])):
        if run != last:
            runs.append([])
            last = run
        suffix = suffix[:shared] + rest
        runs[-1].append((shared, suffix, entry))
    found, group = [], []

    def finish() -> None:
        if len(group) > 1 or group and rows["times"][group[0][2]] > 1:
            entries = [entry for _, _, entry in group]
            spans = reaches(
                [shared - 8 for shared, _, _ in group],
                [rows["before"][entry] for entry in entries],
                [len(suffix) - 8 for _, suffix, _ in group],
                [rows["times"][entry] for entry in entries],
            )
            found.extend((rows["run"][entry], rows["entry"][entry], *span) for entry, span in zip(entries, spans) if span)
        group.clear()

    for entry in LoserTree(runs):
        if entry[0] < 8:
            finish()
        group.append(entry)
    finish()
    columns = list(zip(*found)) or [[]] * 4
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["run", "entry", "back", "ahead"])


def counted(crowded: DataFrame) -> DataFrame:
    """The same as ``merged`` for heads in a crowd: every string is counted over all runs."""
    strings = crowded.select(
        "run", "entry", "times", F.octet_length("before").alias("before"), F.posexplode("strings").alias("place", "string")
    )
    repeated = strings.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string")
    least, most = F.min("place"), F.max("place")
    return (
        strings.join(repeated.hint("merge"), "string")
        .groupBy("run", "entry", "before")
        .agg((F.col("before") - least).cast("int").alias("back"), (most + LENGTH - HEAD - F.col("before")).cast("int").alias("ahead"))
        .drop("before")
    )


def repeated_spans(rows: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``_row`` and its ``spans``: the stretches (start, end) around anchors that occur elsewhere too."""
    marks = stored(rows.select("_row", "text").mapInArrow(anchored, "_row long, at int, back int, ahead int, head long"), "anchors")
    # Joining two stored tables lets Spark split a head that very many texts share.
    heads = stored(marks.groupBy("head").agg(F.count("*").alias("n")).where("n > 1"), "shared-heads")
    shared = stored(marks.join(heads.hint("merge"), "head").withColumn("crowded", F.col("n") > crowd).drop("n"), "shared-anchors")
    buckets = shared.count() // MERGE_SUFFIXES + 1
    places = shared.groupBy("_row").agg(F.collect_list(F.struct("at", "back", "ahead", "head", "crowded")).alias("anchors"))
    runs = stored(suffix_runs(rows.select("_row", "text").join(places.hint("merge"), "_row"), buckets), "suffix-runs")
    alone = runs.where("strings is null").drop("places", "strings")
    reach = alone.groupBy("bucket").applyInArrow(merged, "run long, entry int, back int, ahead int")
    reach = reach.unionByName(counted(runs.where("strings is not null")))
    found = runs.select("run", "entry", F.explode("places").alias("place")).join(reach.hint("merge"), ["run", "entry"])
    span = F.struct((F.col("place.at") - F.col("back")).alias("start"), (F.col("place.at") + HEAD + F.col("ahead")).alias("end"))
    return found.groupBy("place._row").agg(F.collect_list(span).alias("spans"))


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every text without its bytes that belong to a string of ``LENGTH`` bytes found elsewhere too.

    Texts are taken as UTF-8 bytes. Strings do not cross texts, may overlap, and are judged on the
    input, so all copies of a passage go, the first one too. Returns ``doc_id, n_bytes, removed, kept``:
    the removed stretches (start, end) in order, and the bytes that are left. A null text counts as
    empty. Repeated rows are copies of each other, missing and shared identifiers do no harm, and an
    empty table gives an empty result. Other columns are not read.

    ``docs`` must come from Parquet files without being joined or repeated (see ``tables.numbered``).
    """
    rows = numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, joined, parts, at = text.as_py().encode(), [], [], 0
                for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
                    if joined and start <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], end)
                    else:
                        joined.append({"start": start, "end": end})
                for span in joined:
                    parts.append(data[at : span["start"]])
                    at = span["end"]
                sizes.append(len(data))
                removed.append(joined)
                kept.append(b"".join([*parts, data[at:]]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = stored(repeated_spans(rows, crowd), "repeated-spans")
    return rows.join(spans.hint("merge"), "_row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


def passage_digests(found: DataFrame) -> DataFrame:
    """One narrow row per text: how much of it was removed, and a checksum of the rest."""
    sizes = F.transform("removed", lambda span: span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
