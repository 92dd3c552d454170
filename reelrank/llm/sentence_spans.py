"""Substring deduplication by sliding spans of sentences.

Every run of consecutive sentences that is just long enough is hashed, once
forwards from its first sentence and once backwards from its last, so that
runs cover a repeated passage to both of its ends.  Passages need not be made
of whole sentences, so runs of a fixed number of words are hashed as well, at
places that the words themselves set.  A global aggregation finds the first
document of each span.  All other documents lose the words that the span
covers, and so does the first one where it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import Spans, TextBlock, byte_set, repeated, run_hashes, text_blocks

FULL_STOP = byte_set(".!?")


class PassageSpans(NamedTuple):
    """First word of each sentence of a block, and runs of words with their rows and hashes."""

    sentence: np.ndarray
    first: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def lowest_nearby(value: np.ndarray, width: int) -> np.ndarray:
    """Whether each value is the lowest of any ``width`` neighbours in a row that include it; ``width`` is a power of two."""
    pad = np.full(width - 1, np.iinfo(value.dtype).max, value.dtype)
    low = np.concatenate([pad, value, pad])
    for pick in (np.minimum, np.maximum):
        step = 1
        while step < width:
            low = pick(low[:-step], low[step:])
            step *= 2
    return low == value


def word_runs(words: Spans, sentence: np.ndarray, n: int) -> np.ndarray:
    """First words of the runs of n words that are compared, chosen by what they say and not by where they stand.

    A run is taken if its hash is the lowest of the runs that begin nearby, so
    two texts take the same runs of what they share, wherever it begins.  Runs
    at either end of a long sentence or text are taken too.
    """
    places = len(words.doc) - n + 1
    if places < 1:
        return np.zeros(0, np.int64)
    first = np.arange(places)
    inside = words.doc[n - 1 :] == words.doc[:places]
    # The last n - 1 words of a text begin no run, so no neighbourhood reaches into two texts.
    value = np.where(inside, run_hashes(words.hash, first, first + n), np.uint64(2**64 - 1))
    taken = lowest_nearby(value, 1 << (n.bit_length() - 1))
    edge = np.append(sentence, len(words.doc))
    long = np.diff(edge) >= n
    taken[edge[:-1][long]] = taken[edge[1:][long] - n] = True
    return np.flatnonzero(taken & inside)


def passage_spans(block: TextBlock, min_sentences: int, min_words: int) -> PassageSpans:
    """Runs of sentences and of words that are compared between texts.

    Sentences end with a full stop, question or exclamation mark before white space, or with a line.
    """
    words = block.words
    n = len(words.doc)
    if not n:
        none = np.zeros(0, np.int64)
        return PassageSpans(none, none, none, none, np.zeros(0, np.uint64))
    breaks = np.zeros(len(block.data) + 1, np.int32)
    np.cumsum(block.data == 10, out=breaks[1:])
    opens = np.ones(n, bool)
    opens[1:] = FULL_STOP[block.data[words.end[:-1] - 1]] | (breaks[words.start[1:]] > breaks[words.end[:-1]]) | (words.doc[1:] != words.doc[:-1])
    at = np.flatnonzero(opens)
    edge, row = np.append(at, n), words.doc[at]
    k = np.arange(len(at))
    ahead = np.maximum(np.searchsorted(edge, at + min_words) - 1, k + min_sentences - 1)
    behind = np.minimum(np.searchsorted(edge, edge[1:] - min_words, "right") - 1, k - min_sentences + 1)
    first, last = np.concatenate([k, behind]), np.concatenate([ahead, k])
    inside = (first >= 0) & (last < len(at))
    first, last = first[inside], last[inside]
    one_text = row[first] == row[last]
    runs = word_runs(words, at, min_words)
    first, end = np.concatenate([edge[first[one_text]], runs]), np.concatenate([edge[last[one_text] + 1], runs + min_words])
    first, end = np.divmod(np.unique(first * (n + 1) + end), n + 1)
    return PassageSpans(at, first, end, words.doc[first], run_hashes(words.hash, first, end))


def repeated_spans(docs: DataFrame, min_sentences: int, min_words: int) -> DataFrame:
    """Spans that documents share with an earlier one: doc_id, spans (their hashes)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            spans = passage_spans(TextBlock(part.column("text")), min_sentences, min_words)
            _, later = repeated(spans.doc, spans.hash)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(spans.doc[~later])), pa.array(spans.hash[~later].view(np.int64))], ["doc_id", "span"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, f"doc_id {kind}, span bigint")
    owners = spans.groupBy("span").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")).where("latest > owner")
    # A document has no more spans than words and twice its sentences.
    return spans.join(owners.drop("latest"), "span").where("doc_id > owner").groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def remove_repeated_sentences(docs: DataFrame, min_sentences: int = 2, min_words: int = 20) -> DataFrame:
    """Every document without repeated passages: all its columns, the text cut, plus n_sentences and n_removed.

    Whole sentences go if at least ``min_sentences`` with ``min_words`` words
    are repeated together.  Any other run of words is sure to be found from
    twice ``min_words`` on, and fewer than ``min_words`` are left at either end
    of it.  n_removed counts the sentences of which no word is left.
    The document with the lowest doc_id keeps a shared span.  Rows with the
    same doc_id count as one document and don't cut each other.  Rows without a
    doc_id lose only what they repeat within themselves.  Null texts stay null,
    texts without a long enough span stay as they are, an empty table gives an
    empty result, and other columns are kept.
    """
    found = repeated_spans(docs, min_sentences, min_words).withColumnRenamed("doc_id", "of")
    rest = [c for c in docs.columns if c not in ("text", "n_sentences", "n_removed")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            texts, total, removed = cut_spans(part.column("text"), part.column("spans"), min_sentences, min_words)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), texts, pa.array(total), pa.array(removed)], [*rest, "text", "n_sentences", "n_removed"])

    joined = docs.join(found, docs["doc_id"] == found["of"], "left").select(*(docs[c] for c in rest), docs["text"], found["spans"])
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    out = joined.mapInArrow(run, f"{kinds}, text string, n_sentences bigint, n_removed bigint")
    return out.select(*(c for c in docs.columns if c in (*rest, "text")), "n_sentences", "n_removed")


def cut_spans(texts: pa.Array, spans: pa.Array, min_sentences: int, min_words: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of the listed spans and of spans that a text repeats; sentences before, and removed."""
    block = TextBlock(texts)
    s = passage_spans(block, min_sentences, min_words)
    _, gone = repeated(s.doc, s.hash)
    listed = spans.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(block.rows), [len(x) if x is not None else 0 for x in spans.to_pylist()])
    if len(listed):
        # A span is to go if its own document lists it; documents and hashes are matched as one value.
        _, code = np.unique(np.concatenate([listed, s.hash]), return_inverse=True)
        gone |= np.isin(code[len(listed) :] * block.rows + s.doc, code[: len(listed)] * block.rows + owner)
    words = block.words
    n = len(words.doc)
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, s.first[gone], 1)
    np.add.at(cover, s.end[gone], -1)
    cut = np.cumsum(cover)[:-1] > 0
    row = words.doc[s.sentence]
    whole = np.logical_and.reduceat(cut, s.sentence) if n else cut
    total, removed = np.bincount(row, minlength=block.rows), np.bincount(row[whole], minlength=block.rows)
    # A word goes with the white space behind it.
    end = np.minimum(np.append(words.start[1:], len(block.data)), block.offsets[1:][words.doc]) if n else words.end
    edges = np.zeros(len(block.data) + 1, np.int8)
    edges[words.start[cut]] += 1
    edges[end[cut]] -= 1
    kept = np.cumsum(edges, dtype=np.int8)[:-1] == 0
    out = texts.to_pylist()
    for k in np.unique(words.doc[cut]):
        low, high = block.offsets[k], block.offsets[k + 1]
        out[k] = block.data[low:high][kept[low:high]].tobytes().decode()
    return pa.array(out, pa.string()), total, removed
