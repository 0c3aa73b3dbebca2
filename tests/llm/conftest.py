"""Made-up documents with the odd rows that every operator must bear."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, _tie string"


WORDS = "river stone light morning walked quietly toward green hills".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 40)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = prose(1, 120).split()
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "ONE", 5: "ÉTÉ", 6: "été", 7: "12 34 !!"}
    rows[8] = " ".join(base)
    for copy in range(9, 30):  # near copies: a few words differ
        words = list(base)
        for place in random.Random(copy).sample(range(120), copy % 9):
            words[place] = f"other{copy}"
        rows[copy] = " ".join(words)
    rows |= {n: prose(n, 5 + n) for n in range(30, 60)}
    rows |= {n: prose(30, 35).upper() for n in range(60, 90)}  # copies but for their case
    rows[90] = prose(90, 30_000)  # very long
    rows[91] = "x" * 70_000  # one endless word
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "a", "b", "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
