"""Repeated passages against a count of all strings. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from motorframe.llm.passages import HEAD, LENGTH, LoserTree, anchors, common, merged, sorted_run, without_repeats
from motorframe.llm.tables import stored


def expected(texts):
    """Removed stretches of each text."""
    counts = Counter(text[i : i + LENGTH] for text in texts for i in range(len(text) - LENGTH + 1))
    spans = []
    for text in texts:
        joined = []
        for i in range(len(text) - LENGTH + 1):
            if counts[text[i : i + LENGTH]] > 1:
                if joined and i <= joined[-1][1]:
                    joined[-1][1] = i + LENGTH
                else:
                    joined.append([i, i + LENGTH])
        spans.append([tuple(span) for span in joined])
    return spans


def pieces(draw, size):
    return "".join(draw.choices("abcdé ", k=size))


@pytest.fixture(scope="module")
def passages():
    """Passages around the least length, cut and joined at random, so that many copies overlap in part."""
    draw = random.Random(4)
    common_ones = [pieces(draw, size) for size in (330, 345, 360, 420, 700, 1500)]
    texts = []
    for _ in range(260):
        parts = []
        for _ in range(draw.randint(1, 4)):
            text = draw.choice(common_ones)
            cut = draw.randint(0, 60)
            parts += [pieces(draw, draw.choice([0, 3, 30])), text[cut : len(text) - draw.randint(0, 60)]]
        texts.append("".join(parts))
    texts += [texts[0], texts[0], "x" * 1_500, "x" * 399, "ab" * 300, "", None, pieces(draw, 5_000), pieces(draw, 450)]
    return texts


@pytest.mark.parametrize("crowd", [10_000, 5])
def test_removed_passages_match_a_count_of_all_strings(spark, passages, crowd):
    rows = spark.createDataFrame([(n, text, "a", 1) for n, text in enumerate(passages)], "doc_id long, text string, head string, at int")
    found = without_repeats(rows.repartition(6), crowd).collect()
    texts = [(text or "").encode() for text in passages]
    spans = expected(texts)
    assert sum(map(bool, spans)) > 100 and len(found) == len(texts)
    for row in found:
        assert [(s.start, s.end) for s in row.removed] == spans[row.doc_id], row.doc_id
        text, kept, at = texts[row.doc_id], b"", 0
        for start, end in spans[row.doc_id]:
            kept, at = kept + text[at:start], end
        assert (row.n_bytes, bytes(row.kept)) == (len(text), kept + text[at:])


def test_runs_are_merged_past_a_crowd():
    low, crowded, high = (bytes([*head, *bytes(6)]) + b"x" * (LENGTH - HEAD) for head in ((1, 0), (2, 0), (2, 1)))
    first = {(0, low, b"", ()): [(1, 0)], (0, crowded, b"", (b"string",)): [(2, 0)], (0, high, b"", ()): [(3, 0)]}
    runs = pa.Table.from_batches([*sorted_run(first, 0), *sorted_run({(0, high, b"", ()): [(4, 0)]}, 1)])
    found = merged(runs.filter(runs["strings"].is_null())).to_pylist()
    assert [(row["run"], row["entry"], row["ahead"]) for row in found] == [(0, 2, LENGTH - HEAD), (1, 0, LENGTH - HEAD)]


def test_odd_documents(docs, no_docs, texts):
    rows = {row.doc_id: [(s.start, s.end) for s in row.removed] for row in without_repeats(docs).collect()}
    few = {n: (text or "").encode() for n, text in texts.items() if n not in (90, 91)}
    assert {n: rows[n] for n in few} == dict(zip(few, expected(list(few.values()))))
    assert rows[90] == [] and rows[91] == [(0, 70_000)]
    assert without_repeats(no_docs).count() == 0


def test_rows_without_an_identifier_count(spark):
    text = pieces(random.Random(1), 900)
    rows = stored(spark.createDataFrame([(None, text), (None, text), (7, text[:420]), (7, "short")], "doc_id long, text string"), "test")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in without_repeats(rows).collect()) == [(0, 0), (0, 0), (7, 0), (7, 5)]


def test_anchors_do_not_depend_on_pieces(monkeypatch):
    draw = np.random.default_rng(3)
    data, offsets = draw.integers(97, 101, 6_000).astype(np.uint8), np.array([0, 10, 10, 450, 5_000, 6_000])
    whole = anchors(data, offsets)
    monkeypatch.setattr("motorframe.llm.passages.PIECE", 700)
    assert (anchors(data, offsets) == whole).all()


def test_loser_tree_merges_runs_and_their_common_prefixes():
    draw = random.Random(6)
    for runs in (1, 2, 3, 7, 12):
        words = [sorted("".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(draw.randint(1, 30))) for _ in range(runs)]
        coded = [[(common(a, b), b, 0) for a, b in zip([b"", *run], run)] for run in words]
        found = list(LoserTree(coded))
        ordered = sorted(word for run in words for word in run)
        assert [suffix for _, suffix, _ in found] == ordered
        assert [shared for shared, _, _ in found] == [common(a, b) for a, b in zip([b"", *ordered], ordered)]
