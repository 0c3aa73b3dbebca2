"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given the other role, deleted or inserted, each at its own cost.
The cheapest way to finish from any point depends only on which turn came last, so it is a vector of
four costs. Few such vectors exist once their least cost is taken off.

The method of Four Russians uses that: a table holds, for every vector and every block of
``BLOCK`` turns, the vector in front of the block. A conversation is read from its end in whole
blocks, one lookup each. Blocks are then expanded from front to back to name the edits. Of equally
cheap repairs, the one whose edits come first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SPACES = " \t\n\x0b\x0c\r"

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
ROLES = ("", "system", "user", "assistant")
#: The state after the only role that may be inserted next.
NEXT = (2, 2, 3, 2)
#: Where a kept turn leads, by its role's initial and the state before it.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
#: Costs and edits that complete a conversation which ends in each state.
END, CLOSING = (0, 6, 3, 0), ("", "II", "I", "")
#: Turns as the table sees them: initial and whether the text is cut off. The last must be deleted.
SYMBOLS = [(initial, cut) for initial in KEPT for cut in (False, True)] + [None]
SYMBOL = {symbol: code for code, symbol in enumerate(SYMBOLS)}
LEGAL = {"su", "ua", "au"}


def costs_before(symbol: tuple[str, bool] | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs in front of a turn, given those behind it."""
    costs = [DELETE + cost for cost in after]
    if symbol:
        initial, cut = symbol
        for state in range(4):
            costs[state] = min(costs[state], REROLE + TRUNCATED * cut + after[NEXT[state]])
            if state in KEPT[initial]:
                costs[state] = min(costs[state], TRUNCATED * cut + after[KEPT[initial][state]])
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def first_edits(symbol: tuple[str, bool] | None, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The cheapest edits up to and including a turn, first in the alphabet, and the state they lead to."""
    before, edits = costs_before(symbol, after), ""
    while before[state] != DELETE + after[state]:
        if before[state] == INSERT + before[NEXT[state]]:
            edits, state = edits + "I", NEXT[state]
            continue
        initial, cut = symbol
        kept = KEPT[initial].get(state)
        if kept is not None and before[state] == TRUNCATED * cut + after[kept]:
            return edits + "K", kept
        return edits + "R", NEXT[state]
    return edits + "D", state


class Tables(NamedTuple):
    """``turn`` and ``block`` give the vector in front and the cost taken off, by vector behind and code."""

    vectors: list[tuple[int, ...]]
    turn: tuple[np.ndarray, np.ndarray]
    block: tuple[np.ndarray, np.ndarray]
    edits: list[list[list[tuple[str, int]]]]


#: The tables of this process, once they are built.
built: list[Tables] = []


def tables() -> Tables:
    """The tables, built on first use."""
    if not built:
        built.append(all_tables())
    return built[0]


def all_tables() -> Tables:
    """All vectors that can occur, and what every turn and every block makes of them."""
    vectors, rows = [END], []
    for vector in vectors:  # grows while it is read
        rows.append([])
        for symbol in SYMBOLS:
            costs = costs_before(symbol, vector)
            least = min(costs)
            normal = tuple(cost - least for cost in costs)
            if normal not in vectors:
                vectors.append(normal)
            rows[-1].append((vectors.index(normal), least))
    one, gain = np.moveaxis(np.array(rows), 2, 0)
    ahead, total = one, gain
    for _ in range(BLOCK - 1):
        total = (total[..., None] + gain[ahead]).swapaxes(1, 2).reshape(len(vectors), -1)
        ahead = one[ahead].swapaxes(1, 2).reshape(len(vectors), -1)
    edits = [[[first_edits(symbol, vector, state) for state in range(4)] for symbol in SYMBOLS] for vector in vectors]
    return Tables(vectors, (one, gain), (ahead, total), edits)


def cheapest_edits(symbols: bytes | bytearray) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) that repair a conversation of coded turns."""
    known = tables()
    first = len(symbols) % BLOCK
    codes = np.frombuffer(symbols, np.uint8)[first:].reshape(-1, BLOCK) @ len(SYMBOLS) ** np.arange(BLOCK)[::-1]
    vector, cost, behind = 0, 0, []
    for code in codes[::-1].tolist():
        behind.append(vector)
        cost += int(known.block[1][vector, code])
        vector = int(known.block[0][vector, code])
    behind.append(vector)  # behind the turns that fill no block
    found, state, at = [], 0, 0
    for end in range(first, len(symbols) + 1, BLOCK):
        turns = symbols[at:end]
        at, inner = end, [behind.pop()]
        for symbol in turns[:0:-1]:
            inner.append(int(known.turn[0][inner[-1], symbol]))
        for symbol in turns:
            edits, state = known.edits[inner.pop()][symbol][state]
            found.append(edits)
    for symbol in reversed(symbols[:first]):
        cost += int(known.turn[1][vector, symbol])
        vector = int(known.turn[0][vector, symbol])
    return cost + known.vectors[vector][0], "".join(found) + CLOSING[state]


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Conversation:
    """What is known of one conversation while its turns pass by in order: a byte a turn and some counts."""

    def __init__(self):
        self.symbols = bytearray()
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.before = self.first = self.last = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if self.before is not None:
            self.illegal += self.before + initial not in LEGAL
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if fault:
            self.counts[fault] += 1
        self.before = initial
        lost = fault in ("blank", "duplicate")
        self.symbols.append(SYMBOL[None if lost else (initial if initial in KEPT else "", fault == "truncated")])

    def summary(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (gaps, *self.counts.values(), self.illegal, *cheapest_edits(self.symbols))


class Repaired:
    """SHA-256 of a repaired conversation, fed turn by turn."""

    def __init__(self, audit: str):
        self.edits, self.state, self.hash, self.start = iter(audit), 0, hashlib.sha256(), ""

    def write(self, role: str, text: str) -> None:
        self.hash.update(f"{self.start}{role}:{text}".encode())
        self.start = "\n"

    def insert(self, edit: str | None) -> str | None:
        """Write the turns to be inserted here; returns the edit that follows them."""
        while edit == "I":
            self.state = NEXT[self.state]
            self.write(ROLES[self.state], "")
            edit = next(self.edits, None)
        return edit

    def add(self, role: str, text: str) -> None:
        edit = self.insert(next(self.edits))
        if edit == "K":
            self.state = KEPT[role[:1]][self.state]
            self.write(role, text)
        elif edit == "R":
            self.state = NEXT[self.state]
            self.write(ROLES[self.state], text)

    def digest(self) -> str:
        self.insert(next(self.edits, None))
        return self.hash.hexdigest()


def fault_of(text: Column) -> Column:
    """A text's fault: no character but white space, or no final mark."""
    solid = F.rtrim(text, F.lit(SPACES))
    return F.when(solid == "", F.lit("blank")).when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), F.lit("truncated"))


def repaired_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and repaired text of each conversation.

    ``turns`` has ``conv_id, turn, role, text``. A missing role or text counts as one space, turns
    without a number come first, and turns with the same number are ordered by role and text.
    Other columns are not read. Returns ``conv_id``, the number of missing turn numbers (``gaps``),
    of turns whose first fault is ``blank``, ``duplicate`` or ``truncated``, and of ``illegal``
    neighbouring roles, the repair's ``cost`` and edits (``audit``), and ``repaired_sha256`` of its
    lines ``role:text``. Rows without a ``conv_id`` form one conversation. Conversations that only
    ``known`` names have no faults and an empty repair. Empty tables give an empty result.

    A conversation may hold any share of the table. Its turns stream through one task in order,
    which a hash over its whole text needs. The task keeps a byte for each turn and no texts.
    """
    number = turns.schema["conv_id"].dataType
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    ).withColumn("mark", F.md5("text"))
    order = ["turn", "role", "mark"]
    same = Window.partitionBy("conv_id", "role", "mark").orderBy("turn")
    faults = rows.withColumn("fault", fault_of(F.col("text"))).drop("text")
    seen = F.row_number().over(same) > 1
    faults = faults.withColumn("seen", seen).withColumn(
        "fault", F.when(F.col("seen") & ~F.col("fault").eqNullSafe("blank"), F.lit("duplicate")).otherwise(F.col("fault"))
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation = None, None
        for batch in batches:
            done = []
            for conv_id, turn, role, fault in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "fault"))):
                if conversation is None or conv_id != current:
                    if conversation:
                        done.append((current, *conversation.summary()))
                    current, conversation = conv_id, Conversation()
                if role is not None:  # else the row only names the conversation
                    conversation.add(turn, role[:1], fault)
            yield table(done, summaries)
        if conversation:
            yield table([(current, *conversation.summary())], summaries)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, repaired = None, None
        for batch in batches:
            done = []
            for conv_id, role, text, new in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text", "summary"))):
                if new is None:
                    repaired.add(role, text)
                    continue
                if summary:
                    done.append((*summary, repaired.digest()))
                summary, repaired = (conv_id, *new.values()), Repaired(new["audit"])
            yield table(done, results)
        if summary:
            yield table([(*summary, repaired.digest())], results)

    if known is not None:
        faults = faults.unionByName(known.select("conv_id").distinct(), allowMissingColumns=True)
    spark = turns.sparkSession
    summaries = spark.createDataFrame([], f"conv_id {number.simpleString()}, {SUMMARY}").schema
    results = spark.createDataFrame([], f"conv_id {number.simpleString()}, {SUMMARY}, repaired_sha256 string").schema
    found = faults.repartition("conv_id").sortWithinPartitions("conv_id", *order, "seen").mapInArrow(summarise, summaries)
    heads = found.select("conv_id", F.struct(*summaries.names[1:]).alias("summary"))
    both = heads.unionByName(rows, allowMissingColumns=True).withColumn("is_turn", F.col("summary").isNull())
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *order).mapInArrow(digest, results)


def table(rows: list[tuple], schema) -> pa.RecordBatch:
    """``rows`` as an Arrow batch with the columns of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(columns, kinds)], kinds.names)
