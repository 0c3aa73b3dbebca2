"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit tells from a text's
letter trigrams on which side of the split its language stands. Decoding picks the codeword
with the least loss, in which reliable bits weigh more, so a few wrong bits do no harm. A
text whose two nearest codewords are about equally near is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.llm.text_bytes import blocks, text_buffer

SAMPLE_PER_LANGUAGE = 2_000
SLOTS = 1 << 16
SMOOTHING = 0.5
UNDETERMINED = "und"
CERTAIN = 0.6

#: Letters keep their identity (A-Z folded to a-z); every other ASCII byte counts as a gap.
FOLDED = np.zeros(256, np.uint32)
FOLDED[ord("a") : ord("z") + 1] = FOLDED[ord("A") : ord("Z") + 1] = np.arange(1, 27)
FOLDED[128:] = np.arange(27, 155)
ASCII_LETTER = (FOLDED > 0) & (np.arange(256) < 128)


def trigrams(data: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Slot of the three letters that end at each byte. Before a text's start there are gaps."""
    letters = FOLDED[data]
    before = np.concatenate([np.zeros(2, np.uint32), letters])
    one, two = before[1:-1].copy(), before[:-2].copy()
    one[starts] = two[starts] = 0
    two[np.minimum(np.add(starts, 1), len(two) - 1)] = 0
    return (((two * np.uint32(155) + one) * np.uint32(155) + letters) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """``codes`` has a row of +1 and -1 per language, ``weights`` a column of trigram weights per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, sums: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language (index) and its score from each text's summed trigram weights.

        The sums count per letter, so numbers and symbols do not make a text less certain.
        """
        if len(self.languages) == 1:
            return np.zeros(len(sums), int), np.ones(len(sums))
        margin = sums / np.maximum(letters, 1)[:, None] / self.reliability
        loss = np.exp(-np.clip(margin, -3, 3)[:, None, :] * self.codes[None]) @ (self.reliability / self.reliability.sum())
        nearness = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), 1 / nearness.sum(axis=1)


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to five languages get every split into two sides. More get the best of some random
    codes: the one whose nearest two codewords differ most.
    """
    if count <= 5:
        splits = [s for s in product((1, -1), repeat=count) if s[0] == 1 and -1 in s]
        return np.array(splits, np.float32).T.reshape(count, len(splits))
    draw = np.random.default_rng(count)
    bits = 4 * int(np.ceil(np.log2(count))) + 3
    best, widest = None, -1
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (count, bits))
        apart = (code @ code.T - 2 * bits * np.eye(count)).max()
        if abs(code.sum(axis=0)).max() < count and (bits - apart) > widest:
            best, widest = code, bits - apart
    return best.astype(np.float32)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language over one partition of the sample."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        languages = batch.column("lang").to_pylist()
        for row, language in enumerate(languages):
            own = totals.setdefault(language, np.zeros(SLOTS, np.int64))
            for at in range(offsets[row], offsets[row + 1], SLOTS * 16):
                own += np.bincount(trigrams(data[at : min(at + SLOTS * 16, offsets[row + 1])]), minlength=SLOTS)
    for language, own in totals.items():
        slots = np.flatnonzero(own)
        names = pa.array([language] * len(slots), pa.string())
        yield pa.RecordBatch.from_arrays([names, pa.array(slots), pa.array(own[slots])], ["lang", "slot", "n"])


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``per_language`` documents per language.

    The documents are chosen by a hash of ``doc_id``. Rows without text or language are left
    out. Spark counts their trigrams; only the counts, one per language and slot, are collected.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    bound = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    counts = (
        usable.where(draw < bound[F.col("lang")])
        .select("lang", "text")
        .mapInArrow(counted, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    seen = np.full((len(languages), SLOTS), SMOOTHING)
    np.add.at(seen, (np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["slot"]), counts["n"])
    share = seen / seen.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log(share[bit > 0].mean(axis=0) / share[bit < 0].mean(axis=0)) for bit in codes.T]
    weights = np.array(sides, np.float32).reshape(len(sides), SLOTS).T
    expected = (share @ weights) * codes
    reliability = np.maximum(expected.min(axis=0), 0.01) if len(sides) else np.zeros(0)
    return LanguageModel(languages, codes, np.ascontiguousarray(weights), reliability)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, ambiguous`` to ``docs``, reading ``text`` to its end.

    A null text, or one without a letter, gives ``und`` with score 0. So does every text if
    the model knows no language. ``ambiguous`` is true where the score is below ``CERTAIN``.
    Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            data, offsets = text_buffer(texts)
            sums = np.zeros((batch.num_rows, model.weights.shape[1]))
            letters, ascii_letters = np.zeros((2, batch.num_rows), np.int64)
            for first, last in blocks(offsets):
                for at in range(offsets[first], offsets[last], 1 << 21):  # only a very long text takes more than one turn
                    part = data[at : min(at + (1 << 21), offsets[last])]
                    bounds = np.clip(offsets[first:last] - at, 0, None)
                    full = np.flatnonzero(offsets[first + 1 : last + 1] > offsets[first:last])
                    sums[first + full] += np.add.reduceat(model.weights[trigrams(part, bounds[full])], bounds[full], axis=0)
                    letters[first + full] += np.add.reduceat((FOLDED[part] > 0).astype(np.int64), bounds[full])
                    ascii_letters[first + full] += np.add.reduceat(ASCII_LETTER[part].astype(np.int64), bounds[full])
            known = ascii_letters > 0
            for row in np.flatnonzero((letters > 0) & ~known):
                known[row] = has_letter(texts[int(row)].as_py())
            known &= bool(model.languages)
            names, score = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            if known.any():
                best, score[known] = model.predict(sums[known], letters[known])
                names[known] = np.array(model.languages, object)[best]
            columns = [pa.array(names, pa.string()), pa.array(score), pa.array(score < CERTAIN)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "ambiguous"]
            )

    schema = docs.withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}
    ).schema
    return docs.mapInArrow(predict, schema)


def fold_of(row_id: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its identifier written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.encode(F.col(row_id).cast("string"), "UTF-8")), F.lit(folds))


def document_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out fold.

    Returns ``doc_id, held_out, lang_pred, score, ambiguous``, one row per row of ``docs``.
    """
    fold = F.coalesce(fold_of("doc_id", folds) == held_out, F.lit(False))
    model = fit_languages(docs.where(~fold))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", fold.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
