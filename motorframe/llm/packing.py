"""Pack tokenised documents into as few fixed-length sequences as possible.

Sequences are planned from the number of pieces of each length, which is all that matters
for packing and never exceeds one count per length. Identical sequences are planned
together, so the plan stays small however many documents there are:

1. Martello-Toth reduction: for the longest piece left, a set of partners is fixed for good
   when it provably dominates every other way to fill that piece's sequence.
2. Best fit, from long to short, places what remains.

Each document piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorframe.llm.tables import preceding_total, slice_count, stored

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
CACHED_PARTS, CACHED_STEMS = 500_000, 1_000_000
#: Longer parts, such as whole texts without spaces, are tokenised each time. So the caches stay below 0.5 GB.
CACHED_LENGTH = 48

#: Byte-level vocabularies write a byte without a visible Latin-1 character as the next one from 256 on.
_HIDDEN = [byte for byte in range(256) if byte < 33 or 126 < byte < 161 or byte == 173]
BYTE_LETTERS = {byte: 256 + place for place, byte in enumerate(_HIDDEN)}
TOKENIZER_FILE = "word_bpe_49k.json"


class Lengths:
    """How many pieces of each length are left, with quick access to the longest that fits."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in counts.items() if n}
        self.sorted = sorted(self.left)

    def longest(self, most: int) -> int:
        """The longest length up to ``most``, or 0."""
        at = int(np.searchsorted(self.sorted, most, "right")) - 1
        return self.sorted[at] if at >= 0 else 0

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            del self.sorted[int(np.searchsorted(self.sorted, length))]


def reduced(pieces: Lengths, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fix sequences that dominate every alternative for one of their pieces.

    For a piece ``a``, from the longest down, the longest partner ``b`` that fits is final if
    the two fill the sequence, or if not even the two shortest pieces fit beside ``a``: then
    it can have one partner at most, and the longest is best. Without a partner, ``a`` stands
    alone. Fixed pieces leave the instance, which only makes the shortest ones longer, so a
    fixed pair can be repeated until one of its lengths runs out. Returns (number of
    sequences, lengths in each).
    """
    fixed = []
    for a in list(reversed(pieces.sorted)):
        while n := pieces.left.get(a, 0):
            b = pieces.longest(capacity - a)
            if b == a and n == 1:
                b = pieces.longest(a - 1)
            shortest = [x for x in pieces.sorted[:3] for _ in range(min(2, pieces.left[x] - (x == a)))][:2]
            if b and a + b < capacity and len(shortest) == 2 and a + sum(shortest) <= capacity:
                break
            times = min(n, pieces.left[b]) if b and b != a else n // 2 if b else n
            pieces.take(a, times)
            if b:
                pieces.take(b, times)
            fixed.append((times, (a, b) if b else (a,)))
    return fixed


def best_fit(pieces: Lengths, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Place lengths from long to short into the fullest open sequences that still hold them."""
    open_ones: dict[int, list[list]] = defaultdict(list)
    rooms: list[int] = []

    def keep(room: int, times: int, lengths: tuple[int, ...]) -> None:
        if not open_ones[room]:
            at = int(np.searchsorted(rooms, room))
            rooms.insert(at, room)
        open_ones[room].append([times, lengths])

    for length in reversed(pieces.sorted):
        n = pieces.left[length]
        while n:
            at = int(np.searchsorted(rooms, length))
            if at == len(rooms):
                each = capacity // length
                if n >= each:
                    keep(capacity - each * length, n // each, (length,) * each)
                if n % each:
                    keep(capacity - n % each * length, 1, (length,) * (n % each))
                break
            room = rooms[at]
            times, lengths = open_ones[room].pop()
            if not open_ones[room]:
                del rooms[at]
            used = min(n, times)
            if used < times:
                keep(room, times - used, lengths)
            keep(room - length, used, (*lengths, length))
            n -= used
    return [(times, lengths) for groups in open_ones.values() for times, lengths in groups]


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places as rows (length, first rank, first sequence, offset), sorted by length and rank.

    A row covers all ranks up to the next row of its length; each next rank goes to the next
    sequence at the same offset.
    """
    pieces = Lengths(counts)
    ranks: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for times, lengths in reduced(pieces, capacity) + best_fit(pieces, capacity):
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` from 1 to ``capacity``.

    ``pieces`` must be a stored table with a ``doc_id``; it may repeat rows, and each gets a
    place of its own. Which of several pieces of the same length gets which place does not
    change the number of sequences. An empty table gives an empty result.
    """
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # one row per length
    rows = sum(r["n"] for r in sizes)
    plan = packing_plan({r["length"]: r["n"] for r in sizes}, capacity)
    keys = plan[:, 0] << 44 | plan[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((keys, plan))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, plan = shared.value
        row = plan[np.searchsorted(keys, length.to_numpy(np.int64) << 44 | rank.to_numpy(np.int64), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank - row[:, 1], "offset": row[:, 3]})

    parts = slice_count(rows)
    numbered = stored(
        pieces.withColumn("_tie", F.monotonically_increasing_id()).withColumn(
            "_part", F.pmod(F.xxhash64("doc_id", "_tie"), F.lit(parts))
        ),
        "pieces",
    )
    ranked = preceding_total(numbered, ["length"], "_part", [F.col("_tie")], F.lit(1), "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit numbers, tokenising each new word once.

    The tokenizer drops white space and never joins characters across it, so a text's ids are
    those of its space-separated parts in order. It also ignores case and cuts between a letter
    or digit and the punctuation after it, so parts that differ only in these share a stem. A
    stem of letters is one word to the tokenizer and goes straight to its merge table.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts = text.split(" ")
        new, long = set(parts).difference(self.parts), {}
        if new:
            if len(self.parts) > CACHED_PARTS:
                self.parts.clear()
                new = set(parts)
            if len(self.stems) > CACHED_STEMS:
                self.stems.clear()
            for part in new:
                stem = part.rstrip(punctuation)
                # An accent that lower-casing splits off would join the punctuation.
                if "<|" in part or not stem[-1:].lower().isalnum():
                    stem = part
                known = self.parts if len(part) <= CACHED_LENGTH else long
                known[part] = self.ids(stem) + self.ids(part[len(stem) :])
        if long:
            return b"".join(long[part] if part in long else self.parts[part] for part in parts)
        return b"".join(map(self.parts.__getitem__, parts))

    def ids(self, stem: str) -> bytes:
        word = plain_word(stem)
        known = self.stems.get(word or stem)
        if known is None:
            if word:
                letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = [token.id for token in self.merges.tokenize(letters)]
            else:
                ids = self.tokenizer.encode(stem, add_special_tokens=False).ids
            known = pack(f"<{len(ids)}I", *ids)
            if len(stem) <= CACHED_LENGTH:
                self.stems[word or stem] = known
        return known


def plain_word(stem: str) -> str:
    """``stem`` in lower case if it is all letters, else nothing.

    Nor is it plain if accents have yet to be composed, or if it has a capital sigma, whose
    lower case depends on its place.
    """
    word = stem.lower()
    plain = word.isalpha() and (stem.isascii() or "Σ" not in stem and is_normalized("NFC", stem))
    return word if plain else ""


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids, closed by ``END_OF_TEXT``, into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``. A null or empty text gives one piece
    with the closing id alone. ``tokenizer`` is a tokenizer file that all executors can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        step = 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc_id, at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(column) for column in zip(*rows)]
            if rows:
                columns[0] = columns[0].cast(batch.schema.field("doc_id").type)
                columns[1] = columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents; only texts above ``capacity`` tokens are cut.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(stored(token_pieces(docs, path, capacity), "token-pieces"), capacity)
