"""The corpus pipeline's stages on made-up documents with repeated rows, shared identifiers and clashing columns."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def made(spark):
    texts = [(n, prose(n, 60 + n), "en", "web") for n in range(30)]
    texts += [(5, texts[5][1], "en", "web")]  # a repeated row
    texts += [(7, prose(100, 80), None, "web"), (7, texts[3][1].upper(), "en", "web")]  # an identifier with three texts
    texts += [(40, texts[2][1], "en", "news"), (41, texts[4][1] + " more", "en", None)]  # an exact and a near copy
    texts += [(50, None, "en", "web"), (51, "12 34", "en", "web"), (None, "no number", "en", "web")]
    texts += [(60, texts[6][1] + " more", "en", "web"), (60, prose(101, 70), "en", "web")]  # one near copy, one text of its own
    texts += [(None, prose(102, 50), "en", "web"), (None, texts[8][1], "en", "web")]  # one text of its own, one copy
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    return docs.withColumns({"score": F.lit("mine"), "kept": F.lit("mine"), "size": F.lit("mine"), "copies": F.lit("mine")})


def test_stages_keep_clean_documents_and_their_columns(spark):
    docs = made(spark)
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("language", "exact duplicates", "near duplicates", "source mix"):
        columns = docs.columns
        docs = corpus_pipeline.stored(stages[name](spark, docs, ""), "stage-test")
        assert docs.columns == columns
        assert {tuple(r) for r in docs.select("score", "kept", "size", "copies").distinct().collect()} == {("mine",) * 4}
        kept[name] = Counter(r.doc_id for r in docs.collect())
    assert not kept["language"].keys() & {50, 51}
    assert kept["exact duplicates"] == Counter([*range(30), 7, 41, 60, 60, None, None])  # all texts that no smaller one repeats
    assert kept["near duplicates"] == Counter([*range(30), 7, 60, None, None])
    assert kept["near duplicates"] <= kept["source mix"]  # the only source is taken one and a half times
    packed = stages["packing"](spark, docs, "")
    assert packed.agg(F.count("*")).first()[0] >= sum(kept["source mix"].values()) > 0


def test_unlabelled_documents_stay(spark):
    texts = [(0, "plain words"), (1, "的"), (2, "12 34 !!"), (3, ""), (4, None), (None, "no number")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    found = dict(corpus_pipeline.STAGES)["language"](spark, docs, "")
    assert {tuple(r) for r in found.collect()} == {(0, "plain words", None), (1, "的", None), (None, "no number", None)}


def test_no_documents_give_no_sequences(spark):
    docs = made(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage-test")
    assert docs.count() == 0
