"""Language, quality, vector search and archives."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorframe.llm import vector_search
from motorframe.llm.language import codewords, document_languages
from motorframe.llm.quality import document_quality
from motorframe.llm.vector_search import nearest_neighbours
from motorframe.llm.warc import page_of, read_archives, record_id, write_archives

WORDS = {
    "en": "the and of that with from this have which their would there about".split(),
    "de": "der und nicht eine auch werden schon über zwischen jedoch möchte dass".split(),
    "fr": "le et des dans pour elle était avec cette être même où près".split(),
}


def test_languages_of_held_out_documents(spark, docs, no_docs):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(WORDS[lang], k=30)), lang) for i, lang in enumerate(sorted(WORDS) * 60)]
    odd = [(900, None, "en"), (901, "123 !?", "en"), (902, "— …", None), (903, "的", None)]
    made = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in document_languages(made).collect()}
    assert len(found) == len(rows) + len(odd)
    for doc_id, _, lang in rows:
        assert found[doc_id].lang_pred == lang
        assert found[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and found[903].lang_pred != "und"
    assert document_languages(docs).count() == docs.count() and document_languages(no_docs).count() == 0


@pytest.mark.parametrize("count", [2, 5, 12])
def test_codewords_differ(count):
    codes = codewords(count)
    assert len({tuple(code) for code in codes}) == count


def test_quality_of_held_out_documents(spark, docs, no_docs, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scored = document_quality(documents, labels).join(labels, "doc_id").where("held_out").collect()
    right = np.mean([r.predicted == r.quality for r in scored])
    assert len(scored) > 30 and right >= 0.9
    assert all(0 <= r.score <= 1 for r in document_quality(docs, labels.limit(0)).collect())
    assert document_quality(no_docs, labels).count() == 0


def test_neighbours_have_high_recall_and_exact_scores(spark):
    draw = np.random.default_rng(5)
    table = draw.normal(size=(3000, 8)).astype(np.float32)
    table[::3] = table[0]  # a third of all rows are the same vector
    rows = [(i, row.tolist()) for i, row in enumerate(table)]
    odd = [(4000, None), (4020, [0.0] * 8), (4040, [float("nan")] * 8), (4060, [None] * 8), (4080, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, ranks in found.items():
        scores = (table.astype(float) * table[query].astype(float)).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert sorted(ranks) == list(range(1, 21))
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in ranks.values())
        hits += len({i for i, _ in ranks.values()} & set(best.tolist()))
    assert hits >= 0.95 * 20 * len(found)
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def recall(spark, table):
    """Share of the 20 nearest vectors that are found for every twentieth one; all get 20 results."""
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(table)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = table[::20] @ table.T
    scores[np.arange(len(scores)), np.arange(0, len(table), 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert [len(found[i]) for i in range(0, len(table), 20)] == [20] * len(best)
    return np.mean([len(found[20 * i] & set(near.tolist())) / 20 for i, near in enumerate(best)])


def test_posting_lists_alone_decide_what_is_found(spark, monkeypatch):
    table = np.random.default_rng(6).normal(size=(6000, 8))
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 30)
    monkeypatch.setattr(vector_search, "SOUGHT", 0.0)  # reads too few lists, though the sample is the whole table
    assert recall(spark, table) < 0.9
    monkeypatch.undo()
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 30)
    monkeypatch.setattr(vector_search, "SAMPLE_VECTORS", 1000)
    assert recall(spark, table) >= 0.95


def test_archives_round_trip(spark):
    long = "<html>" + "é" * 100 + "</html>"
    pages = {-5: long, 7: long, 3: long, 4: None, 6: "", 8: "short", 9: "short", 10: "x" * 300_000, 11: "a\r\n\r\nb" * 40}
    rows = [(i, None if i == 4 else f"http://site.example.com/ü ?q={i}\n", html) for i, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in read_archives(write_archives(table)).collect()}
    assert set(found) == set(pages)
    for page_id, html in pages.items():
        payload, r = (html or "").encode(), found[page_id]
        revisit = html == long and page_id != -5
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", -5) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert read_archives(write_archives(table.limit(0))).count() == 0
    assert page_of(record_id(-5)) == -5 and page_of(record_id(None)) is None
