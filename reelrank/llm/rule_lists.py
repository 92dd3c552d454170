"""Quality rules: an ordered list of threshold rules, learned from labelled documents.

Every document is reduced to a few plain statistics.  Fixed floor rules reject
texts that are too short or mostly repetition.  For the rest, sequential
covering learns a decision list from labelled statistics: it grows one
conjunction of thresholds after another that singles out poor documents,
prunes each on rows that it did not see, and removes what it covers.  The list
becomes an ordered Spark conditional expression, so people can read, edit and
store the rules, and applying them needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_texts
from .text import CONTINUATION, LOWER, SEPARATOR, SYMBOL, UPPER, TextBlock, repeated, shingles, text_blocks

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_lines"]

# What rules may test: a name, and the expression over the counts that gives its value.
MEASURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(n_letters, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of every text; a null text counts as an empty one."""
    block = TextBlock(texts)
    words, lines = block.words, block.lines
    at, value = shingles(words, 3)
    # A text of one or two words has a single shingle, which can't repeat.
    twice, _ = repeated(words.doc[at], value)
    covered = np.zeros(len(words.doc) + 2, bool)
    for j in range(3):
        covered[at[twice] + j] = True
    letters = (~SEPARATOR & ~CONTINUATION)[block.data]
    filled = block.within(~SEPARATOR[block.data], lines.start, lines.end) > 0
    _, again = repeated(lines.doc[filled], lines.hash[filled])
    per_doc = lambda doc: np.bincount(doc, minlength=block.rows).astype(np.int64)
    return {
        "n_words": per_doc(words.doc),
        "word_chars": block.per_row(letters),
        "n_symbols": block.per_row(SYMBOL[block.data]),
        "n_dup_lines": per_doc(lines.doc[filled][again]),
        "n_repeat_words": per_doc(words.doc[covered[: len(words.doc)]]),
        "n_upper": block.per_row(UPPER[block.data]),
        "n_letters": block.per_row((UPPER | LOWER)[block.data]),
        "n_lines": per_doc(lines.doc[filled]),
    }


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document with its text counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            counts = text_counts(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [pa.array(counts[c]) for c in COUNTS], keep + COUNTS)

    source = docs.select(*keep, "text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text")
    return source.mapInArrow(run, ", ".join([kept, *(f"{c} bigint" for c in COUNTS)]))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.measure]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = F.expr(MEASURES[self.measure])
        return x > self.threshold if self.above else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(len(next(iter(values.values()))), bool))


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the most information gained on poor rows until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < max_conditions and inside.any() and not poor[inside].all():
        base = np.log2(max(poor[inside].mean(), 1e-9))
        best: tuple[float, Condition | None] = (1e-6, None)
        for name, x in values.items():
            cuts = np.unique(np.quantile(x[inside], np.linspace(0, 1, 51)))
            # Thresholds lie midway between values; of equally good ones the widest gap wins.
            for t in ((cuts[1:] + cuts[:-1]) / 2)[np.argsort(cuts[:-1] - cuts[1:], kind="stable")]:
                for above in (True, False):
                    hit = inside & ((x > t) if above else (x <= t))
                    if p := int(poor[hit].sum()):
                        gain = p * (np.log2(p / hit.sum()) - base)
                        if gain > best[0]:
                            best = (gain, Condition(name, above, float(t)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], poor: np.ndarray, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.9, min_rows: int = 3
) -> list[Rule]:
    """Ordered rules whose rows are poor, each checked on a third of the rows that did not grow it."""
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    pruning = np.arange(len(poor)) % 3 == 2
    take = lambda rows: ({k: v[rows] for k, v in values.items()}, poor[rows])
    while len(rules) < max_rules and (left & ~pruning & poor).any():
        rule = _grow(*take(left & ~pruning), max_conditions)
        unseen, truth = take(left & pruning)

        def worth(r: Rule) -> float:
            hit = _covered(r, unseen)
            return (truth[hit].sum() - (~truth[hit]).sum()) / (hit.sum() + 1)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        hit = left & _covered(rule, values) if rule else np.zeros(len(poor), bool)
        if hit.sum() < min_rows or poor[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects, as one ordered conditional expression."""
    out = F
    for rule in rules:
        out = out.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), F.lit(False))
    return F.lit(True) if out is F else out.otherwise(F.lit(True))


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000) -> list[Rule]:
    """Learn the list from at most about ``sample_rows`` labelled documents; without labels it is empty."""
    rows = with_counts(labelled_texts(docs, labels, label, sample_rows), ["label"])
    # The floor rules decide the rest, so the list learns only from texts that pass them.
    rows = rows.where(~floor_rule()).select("label", *(F.expr(e).cast("double").alias(k) for k, e in MEASURES.items())).toPandas()
    if rows.empty:
        return []
    rows = rows.sort_values(list(rows.columns)).sample(frac=1, random_state=7)
    return learn_rules({k: rows[k].to_numpy() for k in MEASURES}, rows["label"].to_numpy() == 0)


def floor_rule(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts that are too short or mostly repeat their own three-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    Null and empty texts have zero counts and fail the floor rules.  Repeated
    rows are judged alike, an empty table gives an empty result, and columns
    other than doc_id and text are ignored.
    """
    judged = with_counts(docs, ["doc_id"]).withColumn("base_failed", floor_rule())
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
