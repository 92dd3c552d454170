"""Quality classifier: a linear-chain conditional random field over the lines of a text.

Each line is described by plain byte and word statistics of its own and of its
neighbours.  The field labels every line good or bad, letting adjacent lines
support each other; forward-backward gives the probability that a line is
good, and the length-weighted mean over the lines is the quality of the text.
The weights are fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import held_out, labelled_texts
from .text import CONTINUATION, DIGIT, LOWER, SEPARATOR, SYMBOL, UPPER, TextBlock, byte_set, repeated, shingles, text_blocks

LOUD = byte_set("!?")
STOPS = byte_set(".,;:")
OWN = ["symbols", "upper", "loud", "stops", "digits", "echoed", "looped", "chars_per_word", "short", "seen"]
FEATURES = ["bias", *OWN, *(f"near_{name}" for name in OWN)]


@dataclass
class Lines:
    """Lines of a block of texts: the text of each, its length in bytes, and its features."""

    doc: np.ndarray
    size: np.ndarray
    x: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Features of every line that holds a word."""
    block = TextBlock(texts)
    words, all_lines = block.words, block.lines
    count = lambda table: block.within(table[block.data], all_lines.start, all_lines.end).astype(float)
    line_of = np.searchsorted(all_lines.start, words.start, "right") - 1
    n_words = np.bincount(line_of, minlength=len(all_lines.doc)).astype(float)
    echo = np.zeros(len(words.doc), bool)
    echo[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    at, value = shingles(words, 3)
    loop = np.zeros(len(words.doc), bool)
    loop[at[repeated(words.doc[at], value)[0]]] = True
    per_word = lambda flags: np.bincount(line_of, flags, minlength=len(all_lines.doc)) / np.maximum(n_words, 1)
    chars = np.maximum(count(~SEPARATOR & ~CONTINUATION), 1)
    own = np.column_stack([
        np.minimum(count(SYMBOL) / np.maximum(n_words, 1), 1),
        count(UPPER) / np.maximum(count(UPPER | LOWER), 1),
        np.minimum(count(LOUD) / np.maximum(n_words, 1), 1),
        np.minimum(count(STOPS) / np.maximum(n_words, 1), 1),
        count(DIGIT) / chars,
        per_word(echo),
        per_word(loop),
        np.minimum(chars / np.maximum(n_words, 1), 20) / 20,
        1 / np.maximum(n_words, 1),
        repeated(all_lines.doc, all_lines.hash)[1],
    ])
    kept = n_words > 0
    own, doc = own[kept], all_lines.doc[kept]
    near, sides = np.zeros_like(own), np.zeros(len(doc))
    same = doc[1:] == doc[:-1]
    near[1:][same] += own[:-1][same]
    near[:-1][same] += own[1:][same]
    sides[1:] += same
    sides[:-1] += same
    near = np.where(sides[:, None] > 0, near / np.maximum(sides, 1)[:, None], own)
    return Lines(doc, (all_lines.end - all_lines.start)[kept], np.column_stack([np.ones(len(doc)), own, near]))


def _steps(doc: np.ndarray) -> list[np.ndarray]:
    """For chains stored one after another: the rows at place 0 of every chain, at place 1, and so on."""
    if not len(doc):
        return []
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    size = np.diff(np.append(first, len(doc)))
    first = first[np.argsort(-size, kind="stable")]
    longer = len(size) - np.searchsorted(np.sort(size), np.arange(size.max()), "right")
    return [first[:n] + k for k, n in enumerate(longer)]


def marginals(doc: np.ndarray, good: np.ndarray, joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``good`` holds each line's log-odds of being good by itself and ``joint``
    the 2 by 2 scores of adjacent labels.  Returns the probability that each
    line is good, and the expected number of adjacent label pairs.
    """
    steps = _steps(doc)
    ahead, behind, pairs = good.astype(float), np.zeros(len(good)), np.zeros((2, 2))
    for rows in steps[1:]:
        before = ahead[rows - 1]
        ahead[rows] += np.logaddexp(joint[0, 1], joint[1, 1] + before) - np.logaddexp(joint[0, 0], joint[1, 0] + before)
    for rows in reversed(steps[1:]):
        after = good[rows] + behind[rows]
        behind[rows - 1] = np.logaddexp(joint[1, 0], joint[1, 1] + after) - np.logaddexp(joint[0, 0], joint[0, 1] + after)
        score = np.stack([joint[i, j] + i * ahead[rows - 1] + j * after for i in (0, 1) for j in (0, 1)])
        score = np.exp(score - score.max(0))
        pairs += (score / score.sum(0)).sum(1).reshape(2, 2)
    return 1 / (1 + np.exp(-np.clip(ahead + behind, -500, 500))), pairs


@dataclass(frozen=True)
class LineField:
    """Fitted weights: of the features, of adjacent labels, and of the step from mean line quality to a probability."""

    weights: np.ndarray
    joint: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality of every text from 0 to 1; a text without a word scores 0."""
        lines = line_features(texts)
        good, _ = marginals(lines.doc, lines.x @ self.weights, self.joint)
        size = np.bincount(lines.doc, lines.size, minlength=len(texts))
        mean = np.bincount(lines.doc, lines.size * good, minlength=len(texts)) / np.maximum(size, 1)
        return np.where(size > 0, self.calibrated(mean), 0.0)

    def calibrated(self, mean: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * mean + self.offset, -500, 500)))


def fit_field(doc: np.ndarray, size: np.ndarray, x: np.ndarray, label: np.ndarray, rounds: int = 200, ridge: float = 1e-4) -> LineField:
    """Fit the field by gradient ascent on the likelihood of the line labels.

    Labels are known per text only, so every line starts with the label of its
    text.  Half-way, lines of poor texts that the field finds good are relabelled.
    """
    weights, joint = np.zeros(x.shape[1]), np.zeros((2, 2))
    moment, power = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    target = label.astype(float)
    inner = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    for k in range(1, rounds + 1):
        good, pairs = marginals(doc, x @ weights, joint)
        if k == rounds // 2:
            target = np.where((label == 0) & (good > 0.5), 1.0, label)
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[inner - 1].astype(int), target[inner].astype(int)), 1)
        gradient = np.concatenate([x.T @ (target - good), (seen - pairs).ravel()]) / len(doc)
        gradient -= ridge * np.concatenate([weights, joint.ravel()])
        moment = 0.9 * moment + 0.1 * gradient
        power = 0.99 * power + 0.01 * gradient**2
        step = 0.3 * (moment / (1 - 0.9**k)) / (np.sqrt(power / (1 - 0.99**k)) + 1e-8)
        weights, joint = weights + step[:-4], joint + step[-4:].reshape(2, 2)
    good, _ = marginals(doc, x @ weights, joint)
    _, chain = np.unique(doc, return_inverse=True)
    mean = np.bincount(chain, size * good) / np.bincount(chain, size)
    truth = np.bincount(chain, label) / np.bincount(chain)
    slope, offset = _logistic(mean, truth)
    return LineField(weights, joint, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton steps."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w += np.linalg.solve((a.T * (p * (1 - p))) @ a + ridge * np.eye(2), a.T @ (y - p) - ridge * w)
    return float(w[0]), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 6_000) -> LineField:
    """Fit on at most about ``sample_rows`` labelled texts; only their line features reach the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            lines = line_features(part.column("text"))
            packed = [lines.x[lines.doc == k].astype(np.float32).tobytes() for k in range(part.num_rows)]
            sizes = [lines.size[lines.doc == k].astype(np.int64).tobytes() for k in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int32()), pa.array(packed, pa.binary()), pa.array(sizes, pa.binary())], ["label", "x", "size"])

    rows = labelled_texts(docs, labels, label, sample_rows).mapInArrow(run, "label int, x binary, size binary").collect()
    # Chains in a fixed order, so that refitting gives the same weights.
    rows = sorted((r for r in rows if r.size), key=lambda r: (r.label, r.x))
    if len({r.label > 0 for r in rows}) < 2:
        return LineField(np.zeros(len(FEATURES)), np.zeros((2, 2)), 1.0, 0.0)
    sizes = [np.frombuffer(r.size, np.int64) for r in rows]
    counts = [len(s) for s in sizes]
    x = np.concatenate([np.frombuffer(r.x, np.float32).reshape(-1, len(FEATURES)) for r in rows]).astype(float)
    return fit_field(np.repeat(np.arange(len(rows)), counts), np.concatenate(sizes), x, np.repeat([int(r.label > 0) for r in rows], counts))


def score_quality(docs: DataFrame, field: LineField, threshold: float = 0.7) -> DataFrame:
    """Every document's doc_id, ``held_out``, ``score`` and ``predicted`` (1 from the threshold on).

    Null and empty texts score 0.  Repeated rows score alike, an empty table
    gives an empty result, and columns other than doc_id and text are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(field.score(part.column("text")))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, field: LineField, threshold: float = 0.7) -> DataFrame:
    """The documents whose quality reaches the threshold, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            yield part.filter(pa.array(field.score(part.column("text")) >= threshold))

    return docs.mapInArrow(run, docs.schema)
