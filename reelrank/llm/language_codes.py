"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit of the codewords one binary
classifier over byte n-grams tells the languages with a 1 from those with a 0.
A text is given the language whose codeword loses least against all bits,
each weighted by how reliable its classifier proved on the training texts, so
a few wrong bits don't change the answer.  The gap to the runner-up is the
score, and a small gap marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import bounded_sample_of_each, held_out
from .text import LOWER, TextBlock, text_blocks

BUCKETS = 1 << 15
UNDETERMINED = "und"

_NOT_LETTER = ~LOWER & (np.arange(256) < 128)


def _grams(block: TextBlock) -> np.ndarray:
    """Bucket of the three-byte gram that starts at each byte.

    Bytes other than letters count as one space, and so does what follows the end of a text.
    """
    data = np.where(_NOT_LETTER[block.data], np.uint8(32), block.data)
    # Upper-case Latin-1 letters in UTF-8 are C3 80 to C3 9E; 32 more gives the lower-case letter.
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[latin[data[latin] < 0x9F]] += 32
    wide = np.concatenate([data, [32, 32]]).astype(np.uint32)
    second, third = wide[1:-1].copy(), wide[2:].copy()
    size = np.diff(block.offsets)
    ends = block.offsets[1:]
    second[ends[size > 0] - 1] = third[ends[size > 0] - 1] = third[ends[size > 1] - 2] = 32
    return ((wide[:-2] * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B) + third * np.uint32(0xC2B2AE35)) >> np.uint32(17)).astype(np.int32)


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """One row of bits per language.

    Up to six languages get every distinct way to part them in two; more get
    random balanced partings, twenty for each doubling of their number.
    """
    if n <= 6:
        columns = [[1, *(k >> j & 1 for j in range(n - 1))] for k in range(max(1, 2 ** (n - 1) - 1))]
        return np.array(columns).T
    rng = np.random.default_rng(seed)
    half = np.arange(n) < n // 2
    return np.array([rng.permutation(half) for _ in range(20 * int(np.ceil(np.log2(n))))]).T.astype(int)


@dataclass(frozen=True)
class LanguageCodes:
    """Fitted classifiers: one column of gram weights per bit, and how far each bit is trusted."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def bits(self, block: TextBlock) -> np.ndarray:
        """Mean evidence per byte for a 1 in each bit of every text."""
        grams, size = _grams(block), np.maximum(np.diff(block.offsets), 1)
        filled = np.flatnonzero(np.diff(block.offsets))
        out = np.zeros((block.rows, self.codes.shape[1]))
        if len(filled):
            for k, column in enumerate(self.weights.T):
                out[filled, k] = np.add.reduceat(column[grams], block.offsets[filled], dtype=np.float64)
        return out / size[:, None]

    def decode(self, texts: pa.Array, min_gap: float = 0.2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, score and ambiguity of every text."""
        block = TextBlock(texts, fold_case=True)
        size = np.diff(block.offsets)
        lettered = block.per_row(LOWER[block.data]) > 0
        for k in np.flatnonzero(~lettered & (size > 0)):
            lettered[k] = any(c.isalpha() for c in texts[int(k)].as_py())
        names = np.full(block.rows, UNDETERMINED, object)
        if not self.languages:
            return names, np.zeros(block.rows), lettered
        # Long texts have surer bits, but evidence per text is kept within bounds.
        margin = self.bits(block) * np.minimum(size, 200)[:, None]
        loss = np.logaddexp(0, -margin[:, None, :] * (2 * self.codes - 1)[None]) @ self.trust
        share = np.exp(loss.min(1, keepdims=True) - loss)
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, axis=1)
        gap = ranked[:, -1] - ranked[:, -2] if len(self.languages) > 1 else np.ones(block.rows)
        names[lettered] = np.array(self.languages, object)[loss.argmin(1)][lettered]
        return names, np.where(lettered, ranked[:, -1], 0.0), lettered & (gap < min_gap)


def fit_languages(docs: DataFrame, sample_rows: int = 10_000) -> LanguageCodes:
    """Learn from about ``sample_rows`` texts of each language at most that name it and aren't held out."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in text_blocks(batches, "text"):
            names = part.column("lang").to_numpy(zero_copy_only=False)
            for name in set(names):
                grams = _grams(TextBlock(part.column("text").filter(pa.array(names == name)), fold_case=True))
                total[name] = total.get(name, 0) + np.bincount(grams, minlength=BUCKETS)
        for name, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])], ["lang", "gram", "n"])

    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    grams = bounded_sample_of_each(known, "lang", "doc_id", sample_rows).select("lang", "text").mapInArrow(count, "lang string, gram int, n bigint")
    # At most one row for each language and bucket.
    rows = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    for k, name in enumerate(languages):
        own = rows[rows["lang"] == name]
        counts[k, own["gram"]] = own["n"]
    codes = codewords(len(languages)) if languages else np.zeros((0, 0), int)
    return _fit_bits(languages, counts, codes)


def _fit_bits(languages: list[str], counts: np.ndarray, codes: np.ndarray) -> LanguageCodes:
    """Naive Bayes weights of each bit's classifier; its trust is how well it separates the training languages."""
    if not languages:
        return LanguageCodes([], codes, np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    share = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
    weights, trust = [], []
    for column in codes.T.astype(bool):
        if column.all():
            weights.append(np.zeros(BUCKETS))
            trust.append(1.0)
            continue
        w = np.log(share[column].mean(0)) - np.log(share[~column].mean(0))
        # The language that the classifier tells worst decides how far it is trusted.
        side = (share @ w) * (2 * column - 1)
        weights.append(w)
        trust.append(max(float(side.min()), 0.01))
    trust = np.array(trust)
    return LanguageCodes(languages, codes, np.column_stack(weights).astype(np.float32), trust / trust.sum())


def identify_languages(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """Every document's doc_id, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous``.

    A null text or one without a letter is undetermined, with score 0.  Repeated
    rows are judged alike, an empty table gives an empty result, and columns
    other than doc_id and text are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            names, score, ambiguous = model.decode(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)], ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
