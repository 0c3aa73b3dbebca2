"""Token counts of whole documents under a unigram vocabulary, with work shared between words.

The best split of a word into pieces is found from left to right: the best score of a prefix
depends on that prefix alone. Distinct words therefore go into a trie, and a prefix that many
words share is scored once. The node where a word ends stores its number of tokens, which
every later occurrence looks up. White space beyond the one space before a word is counted too.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

PIECES_FILE = "piece_bpe_32k.model"
MARK = "▁"
MOST_NODES = 1_000_000
MOST_WORDS = 1_000_000
#: Longer words, such as whole texts without spaces, are neither put into the trie nor remembered.
LONG_WORD = 64
UNKNOWN_PENALTY = 10.0
#: A word with the space before it, or the white space between two of these.
PARTS = re.compile(r" ?\S+|\s+(?= \S)|\s+")


def vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log-probabilities.

    A merge vocabulary states only the order of its pieces by frequency, so the n-th piece
    gets a probability in proportion to 1/n, as Zipf's law has it.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = (n for n in range(model.get_piece_size()) if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n)))
    pieces = [model.id_to_piece(n) for n in sorted(numbers, key=lambda n: -model.get_score(n))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class Node:
    """A prefix: its best score, the tokens of that split, and the characters that follow it."""

    __slots__ = ("score", "tokens", "next")

    def __init__(self, score: float, tokens: int):
        self.score, self.tokens, self.next = score, tokens, {}


class WordTrie:
    """Counts tokens of words; each distinct prefix is scored once.

    A character that no piece covers is spelled in bytes, one token each, at a fixed penalty
    below the rarest piece. The trie starts anew when it reaches ``MOST_NODES``, which bounds its memory
    and changes no count.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        #: Lengths of the pieces that end with two given characters, shortest first.
        self.lengths: dict[str, list[int]] = {}
        for ending, length in sorted({(piece[-2:], len(piece)) for piece in scores if len(piece) > 1}):
            self.lengths.setdefault(ending, []).append(length)
        self.reach = max(map(len, scores), default=1) + 1
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        self.root, self.nodes = Node(0.0, 0), 1

    def count(self, word: str) -> int:
        """Tokens in the best split of ``word``. Of equally good splits, the one with the longest last piece counts."""
        if len(word) > LONG_WORD:
            return self.count_long(word)
        if self.nodes > MOST_NODES:
            self.clear()
        path, node = [self.root], self.root
        for end, letter in enumerate(word, 1):
            following = node.next.get(letter)
            if following is None:
                best = node.score + self.scores.get(letter, self.unknown)
                tokens = node.tokens + (1 if letter in self.scores else len(letter.encode()))
                for length in self.lengths.get(word[max(0, end - 2) : end], ()):
                    if length > end:
                        break
                    score = self.scores.get(word[end - length : end])
                    if score is not None and path[end - length].score + score >= best:
                        best, tokens = path[end - length].score + score, path[end - length].tokens + 1
                following = node.next[letter] = Node(best, tokens)
                self.nodes += 1
            path.append(following)
            node = following
        return node.tokens


    def count_long(self, word: str) -> int:
        """The same outside the trie, keeping no more prefixes than the longest piece reaches back."""
        reach = self.reach
        scores, tokens = [0.0] * reach, [0] * reach
        for end, letter in enumerate(word, 1):
            before, at = (end - 1) % reach, end % reach
            best = scores[before] + self.scores.get(letter, self.unknown)
            count = tokens[before] + (1 if letter in self.scores else len(letter.encode()))
            for length in self.lengths.get(word[max(0, end - 2) : end], ()):
                if length > end:
                    break
                score = self.scores.get(word[end - length : end])
                if score is not None and scores[(end - length) % reach] + score >= best:
                    best, count = scores[(end - length) % reach] + score, tokens[(end - length) % reach] + 1
            scores[at], tokens[at] = best, count
        return tokens[len(word) % reach]


@cache
def word_trie(path: str) -> tuple[WordTrie, dict[str, int]]:
    """One trie per Python worker, and the counts of its words, kept from task to task."""
    return WordTrie(vocabulary(path)), {}


def token_counts(docs: DataFrame, pieces_dir: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row, over its whole text.

    Words are separated by white space. A space, and the start of the text, is the vocabulary's
    mark and belongs to the word after it; all other white space has tokens of its own. A null
    or empty text has no tokens. ``pieces_dir`` holds the vocabulary
    on every executor and defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(pieces_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = word_trie(path)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = PARTS.findall(" " + text) if text else []
                if len(known) > MOST_WORDS:
                    known.clear()
                long = 0
                for part in set(found).difference(known):
                    count = trie.count(part.replace(" ", MARK))
                    if len(part) <= LONG_WORD:
                        known[part] = count
                    else:
                        long += count * found.count(part)
                words.append(len(text.split()))
                tokens.append(long + sum(known.get(part, 0) for part in found) if long else sum(map(known.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
