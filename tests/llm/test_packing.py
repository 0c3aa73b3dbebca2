"""Packing, token counts and source mixing."""

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from motorframe.llm import mixing, packing, token_counts as counting
from motorframe.llm.mixing import mixed_sources
from motorframe.llm.packing import END_OF_TEXT, TOKENIZER_FILE, WordTokenizer, packed_documents, packing_plan
from motorframe.llm.token_counts import MARK, PIECES_FILE, WordTrie, token_counts, vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def ids(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    # Made-up scraps that the tokenizer treats specially: accents, contractions, special tokens, odd spaces.
    scraps = ["a", "B", "é", "É", "é", "Σ", "İ", "ß", "1", "²", ".", "!!", "'s", "'S", "<|", "<|endoftext|>", " ", "\n", "\xa0", "\x85", "̸", "="]
    for seed in range(3000):
        draw = random.Random(seed)
        text = "".join(draw.choices(scraps, k=draw.randint(0, 8)))
        assert words.encode(text) == ids(tokenizer, text), repr(text)


def test_texts_without_spaces_are_not_remembered(tokenizer):
    """Made-up Chinese texts, each one long word to the tokenizer."""
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    draw = random.Random(2)
    for _ in range(50):
        text = "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(2_000))
        text = f"{text} a {text}. {text}"
        assert words.encode(text) == ids(tokenizer, text)
    kept = [len(key) for cache in (words.parts, words.stems) for key in cache]
    assert max(kept) <= packing.CACHED_LENGTH and len(kept) < 10


def test_plans_are_valid_and_no_worse_than_best_fit():
    for seed in range(200):
        draw = random.Random(seed)
        capacity = draw.choice([10, 20, 50])
        counts = Counter(draw.randint(1, capacity) for _ in range(draw.randint(1, 60)))
        plan = packing_plan(dict(counts), capacity)
        filled = defaultdict(list)
        for length, n in counts.items():
            rows = plan[plan[:, 0] == length]
            for rank in range(n):
                _, first, sequence, offset = rows[rows[:, 1] <= rank][-1]
                filled[sequence + rank - first].append((offset, length))
        for pieces in filled.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        rooms: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [room for room in rooms if room >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
        assert len(filled) <= len(rooms)


def test_packed_documents_round_trip(docs, no_docs, texts, tokenizer):
    rows = packed_documents(docs).collect()
    places = defaultdict(list)
    found = {(r.doc_id, r.piece): r for r in rows}
    for doc_id, text in texts.items():
        whole = ids(tokenizer, text or "") + np.array([END_OF_TEXT], "<u4").tobytes()
        for piece, at in enumerate(range(0, len(whole), 4 * 4096)):
            part, r = whole[at : at + 4 * 4096], found.pop((doc_id, piece))
            assert (r.start, r.length, r.ids_crc32) == (at // 4, len(part) // 4, zlib.crc32(part))
            places[r.sequence_id].append((r.offset, r.length))
    assert not found
    for pieces in places.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert packed_documents(no_docs).count() == 0


def test_token_counts_equal_a_unigram_model(docs, no_docs, texts):
    scores = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    model = Tokenizer(models.Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    trie = WordTrie(scores)
    words = {w for text in texts.values() for w in (text or "").split() if len(w) < 100}
    assert {w: trie.count(MARK + w) for w in words} == {w: len(model.encode(MARK + w).ids) for w in words}
    rows = {r.doc_id: r for r in token_counts(docs).collect()}
    for doc_id, text in texts.items():
        found = (text or "").split()
        blank = 4 if text == " \n\t " else 0  # two spaces, a line break, a tab, a space
        assert (rows[doc_id].n_words, rows[doc_id].n_tokens) == (len(found), blank + sum(trie.count(MARK + w) for w in found))
    assert token_counts(no_docs).count() == 0


def test_long_words_count_alike_in_little_memory():
    trie = WordTrie(vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)))
    draw = random.Random(8)
    for _ in range(300):
        word = MARK + "".join(draw.choices("aehinorst的éß", k=draw.randint(0, counting.LONG_WORD - 1)))
        assert trie.count_long(word) == trie.count(word)
    before, word = trie.nodes, "the" * 35_000
    tracemalloc.start()
    assert trie.count(word) == 7 * trie.count(word[: len(word) // 7])
    assert trie.nodes == before and tracemalloc.get_traced_memory()[1] < 500_000
    tracemalloc.stop()


def test_white_space_and_rare_characters_count_as_the_vocabulary_spells_them(spark):
    encoder = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    scraps = ["a b", "a  b", "a    b", " a", "a ", "a\nb", "a\n\n  b", "a \n b", "a\tb", "a\u3000b", "  ", "\n", "的鿿", "a 鿿 b", ""]
    docs = spark.createDataFrame(list(enumerate(scraps)), "doc_id long, text string")
    found = {scraps[r.doc_id]: r.n_tokens for r in token_counts(docs).collect()}
    assert found == {text: len(encoder.encode(text)) for text in scraps}


def test_sources_reach_their_targets(spark, no_docs):
    sizes = {None: 40, "a": 400, "b": 4000, "c": 4000, "d": 100}
    rows, number = [], 0
    for source, words in sizes.items():
        for _ in range(words // 10):
            rows.append((number, source, "word " * 10))
            number += 1
    rows += [(number, "a", None), (number + 1, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixed_sources(docs)
    found = {r.doc_id: r for r in mix.collect()}
    taken, target = Counter(), {}
    for doc_id, source, text in rows:
        taken[source] += found[doc_id].taken
        target[source] = found[doc_id].target
        assert found[doc_id].taken <= 2 * found[doc_id].size
    # Weights in order: a 5, b 2, c 1, d 5, empty 2, null 1. Sources a, d and null are cut at twice their size.
    rest = 1.5 * sum(sizes.values()) - 2 * (400 + 100 + 40)
    expected = {"a": 800, "b": 8000, "c": rest - 8000, "d": 200, "empty": 0, None: 80}
    assert expected["b"] >= rest * 2 / 3 and target == pytest.approx(expected | {"b": rest * 2 / 3, "c": rest / 3})
    assert all(abs(taken[source] - target[source]) <= 5 for source in target)
    assert sorted(mix.collect()) == sorted(mixed_sources(docs.repartition(7)).collect())
    assert mixed_sources(no_docs).count() == 0


def test_slices_of_a_source_are_even(spark, monkeypatch):
    kinds = {"words": "word " * 9, "numbers": "a123 " * 9, "symbols": "1234 " * 9}
    rows = [(n, source, kinds[source]) for n in range(15_000) for source in [list(kinds)[n % 3]]]
    rows += [(n, "all", list(kinds.values())[n % 3]) for n in range(15_000, 20_000)]
    seen = []
    total = mixing.preceding_total
    monkeypatch.setattr(mixing, "preceding_total", lambda df, *rest: seen.append(df) or total(df, *rest))
    mixed_sources(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4))
    slices = seen[0].groupBy("_source", "_part").agg(F.count("*").alias("n"), F.min("_key").alias("low"), F.max("_key").alias("high"))
    found = defaultdict(list)
    for r in slices.collect():
        found[r._source].append((r._part, r.low, r.high, r.n))
    for own in found.values():
        assert max(n for *_, n in own) < 40  # about ten on average
        assert all(one[2] <= two[1] for one, two in zip(sorted(own), sorted(own)[1:]))
