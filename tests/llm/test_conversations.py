"""Conversation repair against a shortest-path search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from motorframe.llm.conversations import SYMBOLS, cheapest_edits, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
AFTER = {"": "user", "s": "user", "u": "assistant", "a": "user"}
MAY_FOLLOW = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def shortest(turns):
    """Cost, edits and lines of the cheapest repair of (role, text, must go, cut off) turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        other = AFTER[last]
        heapq.heappush(heap, (cost + 3, edits + "I", at, other[0], (*lines, f"{other}:")))
        if at < len(turns):
            role, text, must_go, cut = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, lines))
            if not must_go:
                heapq.heappush(heap, (cost + 3 + 3 * cut, edits + "R", at + 1, other[0], (*lines, f"{other}:{text}")))
                if (last, role[:1]) in MAY_FOLLOW:
                    heapq.heappush(heap, (cost + 3 * cut, edits + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


def expected(rows):
    """The summary of one conversation's (turn, role, text) rows."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    faults, seen, turns = defaultdict(int), set(), []
    for _, role, text in rows:
        solid = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, text = shortest(turns)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, digest


def test_blocks_give_the_cheapest_edits_first_in_the_alphabet():
    draw = random.Random(5)
    roles = {"s": "system", "u": "user", "a": "assistant", "": "tool"}
    for _ in range(1500):
        codes = bytes(draw.choices(range(len(SYMBOLS)), k=draw.randint(0, 13)))
        found = [SYMBOLS[code] for code in codes]
        turns = [(roles[s[0]], "", False, s[1]) if s else ("user", "", True, False) for s in found]
        assert cheapest_edits(codes) == shortest(turns)[:2]


def test_conversations_match_a_search_over_all_edits(spark):
    draw = random.Random(3)
    rows = {
        n: [
            (draw.choice([None, *range(8)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), text)
            for text in draw.choices(["Yes.", "No?", "Well", "Fine! ", "é\x0b", "", " \t\n", None], k=draw.randint(1, 12))
        ]
        for n in range(150)
    }
    rows = {n: list({r[0]: r for r in found}.values()) for n, found in rows.items()}  # one turn a number
    rows = {n: [r for r in found for _ in range(draw.choice([1, 1, 1, 2]))] for n, found in rows.items()}  # repeated rows
    rows[None] = [(0, "user", "Who?"), (3, "assistant", "x" * 100_000)]
    rows[200] = [(n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(3_000)]
    turns = spark.createDataFrame([(n, *r) for n, found in rows.items() for r in found], SCHEMA).repartition(7)
    turns = turns.withColumns({"mark": F.lit("mine"), "summary": F.lit("mine"), "fault": F.lit(1)})
    known = spark.createDataFrame([(0,), (0,), (999,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repaired_conversations(turns, known).collect()}
    assert found == {n: expected(found) for n, found in rows.items()} | {999: expected([])}


def test_no_turns_give_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
