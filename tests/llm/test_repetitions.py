"""Runs of repeated words against a search over all periods. All texts are made up for the test."""

import hashlib
import random

import numpy as np

from motorframe.llm.repetitions import NONE, WaveletTree, repeated_runs, run_digests


def plain_runs(words):
    """Every run, found by walking through the text once for each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                length = at + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def check(texts, rows):
    assert len(rows) == len(texts)
    for row in rows:
        words = [w for w in (texts[row.doc_id] or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        expected = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in row.runs] == expected, row.doc_id
        gone = {at for start, period, length in expected for at in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_wavelet_tree_finds_the_next_value():
    draw = np.random.default_rng(1)
    values = draw.permutation(777)
    low, x = draw.integers(0, 777, 500), draw.integers(0, 778, 500)
    high = np.minimum(low + draw.integers(1, 90, 500), 777)
    expected = [min((v for v in values[a:b] if v >= y), default=NONE) for a, b, y in zip(low, high, x)]
    assert WaveletTree(values).successor(low, high, x).tolist() == expected


def test_runs_match_a_search_over_all_periods(spark):
    draw = random.Random(2)
    texts = {}
    for n in range(900):
        words = []
        while len(words) < draw.randint(0, 70):
            part = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 12))]
            words += (part * draw.choice([1, 1, 3, 4, 5, 9]))[: draw.randint(1, 60)]
        texts[n] = draw.choice([" ", "\n", " \t"]).join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    check(texts, repeated_runs(rows).collect())


def test_odd_documents_have_their_runs(docs, no_docs, texts):
    few = {n: text for n, text in texts.items() if n != 90}
    check(few, repeated_runs(docs.where("doc_id != 90")).collect())
    assert repeated_runs(no_docs).count() == 0


def test_long_and_repeated_texts(spark):
    words = [f"w{n}" for n in range(5_000)]
    texts = [(1, " ".join(words * 5)), (2, "x " * 50_000), (2, "x " * 50_000), (None, "é É é É é É é É"), (4, None)]
    found = run_digests(repeated_runs(spark.createDataFrame(texts, "doc_id long, text string"))).collect()
    empty = hashlib.sha256(b"").hexdigest()

    def digests(runs, text):
        return hashlib.sha256(runs.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (1, 1, 0, 25_000, 5_000, 5_000, *digests("0,25000,5000\n", " ".join(words))),
        *2 * [(2, 1, 0, 50_000, 1, 50_000_000, *digests("0,50000,1\n", "x"))],
        (None, 1, 0, 8, 2, 4_000, *digests("0,8,2\n", "é É")),
        (4, 0, None, None, None, None, empty, empty),
    ]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
