"""Benchmark decontamination: documents that hold a benchmark item.

Texts are read in windows no longer than the longest stretch that a match must
leave unchanged, and every window has a 64-bit SimHash of its words.  An item
has the fingerprints of its windows at every offset, so an item that stands in
a text, even with some words changed, always shares a whole window with it.  Fingerprints are looked up by blocks of their bits: two that differ
in few enough bits must agree in one block but for a single bit, so no
fingerprint within the radius is missed.  What is found is then compared
exactly, by the weighted word shingles of the item and the text around it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import TextBlock, shingles, text_blocks

RADIUS = 5
# First bit and width of each block.  One of three blocks holds at most a third of the differing bits.
BLOCKS = [(0, 21), (21, 21), (42, 22)]
STEP = 4
SHINGLE_WORDS = 5
# Items searched for at a time; larger benchmarks take several passes.
PASS_ITEMS = 10_000


def losable_shingles(n_words: int, threshold: float) -> int:
    """How many shingles an item of so many words can lose and still match."""
    return int((1 - threshold) * max(1, n_words - SHINGLE_WORDS + 1) + 1e-9)


def unchanged_words(n_words: int, threshold: float) -> int:
    """Length of the longest stretch that every match of an item of so many words has unchanged.

    A change inside an item costs it all shingles across that place, so the lost
    ones bound the number of stretches that the kept ones lie in.
    """
    lost = losable_shingles(n_words, threshold)
    if not lost:
        return n_words
    kept, stretches = n_words - SHINGLE_WORDS + 1 - lost, lost // (SHINGLE_WORDS - 1) + 1
    return -(-kept // stretches) + SHINGLE_WORDS - 1


def window_words(n_words: int, threshold: float) -> tuple[int, int]:
    """Length and step of the windows that find an item of so many words, changed as far as a match may be."""
    whole = unchanged_words(n_words, threshold)
    for width in (64, 32, 16, 8):
        if whole >= width + STEP - 1:
            return width, STEP
    return min(whole, 8), 1


def votes(words: np.ndarray, step: int) -> np.ndarray:
    """Running totals of the bits of word hashes, after every ``step`` words."""
    usable = len(words) // step * step
    bits = np.unpackbits(words[:usable].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Adding the bits of a few words can't carry from one byte of a machine word to the next.
    sums = bits.view(np.uint64).reshape(-1, step, 8).sum(1).view(np.uint8)
    total = np.zeros((len(sums) + 1, 64), np.uint16)
    np.cumsum(sums, axis=0, out=total[1:], dtype=np.uint16)
    return total


def fingerprints(total: np.ndarray, width: int, step: int) -> np.ndarray:
    """SimHash of the windows of ``width`` words that begin at every ``step``-th word, from their votes."""
    k = width // step
    if len(total) <= k:
        return np.zeros(0, np.uint64)
    # Totals wrap around, their differences don't.
    return np.packbits(total[k:] - total[:-k] > width // 2, axis=1, bitorder="little").view(np.uint64).ravel()


@dataclass
class Item:
    id: int
    n_words: int
    weights: Counter


class ItemIndex:
    """Fingerprints of a bounded number of items, by window length and by bit block."""

    def __init__(self, ids: list[int], texts: list[str], threshold: float):
        self.threshold = threshold
        block = TextBlock(pa.array(texts, pa.string()), fold_case=True)
        edge = np.searchsorted(block.words.doc, np.arange(len(ids) + 1))
        at, value = shingles(block.words, SHINGLE_WORDS)
        cut = np.searchsorted(block.words.doc[at], np.arange(len(ids) + 1))
        self.items = [Item(i, int(edge[k + 1] - edge[k]), Counter(value[cut[k] : cut[k + 1]].tolist())) for k, i in enumerate(ids)]
        prints: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
        for k, item in enumerate(self.items):
            if item.n_words:
                width, step = window_words(item.n_words, threshold)
                prints.setdefault((width, step), []).append((fingerprints(votes(block.words.hash[edge[k] : edge[k + 1]], 1), width, 1), k))
        self.prints = {size: (np.concatenate([p for p, _ in found]), np.repeat([k for _, k in found], [len(p) for p, _ in found])) for size, found in prints.items()}
        self.tables = {size: [self._table(p, *bits) for bits in BLOCKS] for size, (p, _) in self.prints.items()}

    @staticmethod
    def _table(prints: np.ndarray, low: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For one bit block: where the fingerprints within one bit of each value begin in a list, and the list."""
        part = ((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int32)
        near = np.concatenate([part, *(part ^ np.int32(1 << b) for b in range(width))])
        begin = np.zeros((1 << width) + 1, np.int32)
        np.cumsum(np.bincount(near, minlength=1 << width), out=begin[1:])
        return begin, (np.argsort(near, kind="stable") % len(prints)).astype(np.int32)

    def candidates(self, total: np.ndarray, size: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every window within the radius of one of the item's fingerprints."""
        seen, (known, owner) = fingerprints(total, *size), self.prints[size]
        found = []
        for (low, width), (begin, which) in zip(BLOCKS, self.tables[size]):
            part = ((seen >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
            hit = np.flatnonzero(begin[part + 1] > begin[part])
            a, b = begin[part[hit]].astype(np.int64), begin[part[hit] + 1].astype(np.int64)
            window = np.repeat(hit, b - a)
            print_ = which[np.arange(len(window)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + np.repeat(a, b - a)]
            close = np.bitwise_count(seen[window] ^ known[print_]) <= RADIUS
            found.append(np.stack([window[close] * size[1], owner[print_[close]]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """Row, item id and similarity of every item that a text holds."""
        block = TextBlock(texts, fold_case=True)
        words = block.words
        at, value = shingles(words, SHINGLE_WORDS)
        best: dict[tuple[int, int], float] = {}
        totals = {step: votes(words.hash, step) for step in {step for _, step in self.prints}}
        for size in self.prints:
            for first, k in zip(*(x.tolist() for x in self.candidates(totals[size[1]], size))):
                item = self.items[k]
                row = int(words.doc[min(first + size[0] // 2, len(words.doc) - 1)])
                # The item may begin as far before the window, or end as far behind it, as it is longer, words put into it included.
                spare = item.n_words - size[0] + size[1] + losable_shingles(item.n_words, self.threshold) // (SHINGLE_WORDS - 1)
                low, high = np.searchsorted(at, [first - spare, first + size[0] + spare])
                near = value[low:high][words.doc[at[low:high]] == row]
                held = Counter(near.tolist())
                share = sum(min(c, held[s]) for s, c in item.weights.items()) / item.weights.total()
                if share >= self.threshold:
                    best[row, item.id] = max(share, best.get((row, item.id), 0.0))
        return [(row, item, share) for (row, item), share in best.items()]


@lru_cache(maxsize=1)
def shared_index(source: Broadcast, threshold: float) -> ItemIndex:
    """The index of one pass over the items, built once in each Python worker and not in each task."""
    return ItemIndex(*source.value, threshold)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, similarity.

    Similarity is the share of the item's five-word shingles, weighted by how
    often it has them, that stand together in the document.  Case is ignored.
    Null and empty texts hold nothing and null or empty items are held by none.
    Repeated rows give one result, an empty table gives an empty one, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // PASS_ITEMS))
    out = spark.createDataFrame([], f"doc_id {kind}, item_id bigint, similarity double")
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        source = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

        def run(batches: Iterable[pa.RecordBatch], source=source) -> Iterator[pa.RecordBatch]:
            index = shared_index(source, threshold)
            for part in text_blocks(batches, "text"):
                found = index.search(part.column("text"))
                row, item, share = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "similarity"]
                )

        out = out.union(docs.select("doc_id", "text").mapInArrow(run, out.schema))
    return out.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark, **settings).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leak"], "left_anti")
