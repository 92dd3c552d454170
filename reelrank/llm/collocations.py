"""Phrases whose words belong together, by how much more often they meet than by chance.

Only the longest windows of words are counted: a word and the ones that follow
it, padded where the sentence part ends.  Spark's ROLLUP then sums the windows
to shorter and shorter prefixes, which counts every phrase of every length.

A phrase is frequent only if each pair of neighbouring words in it is.  So
pairs are counted first, and the longer windows end at the first rare pair.
The frequent pairs reach the tasks as a bitmap of fixed size; a rare pair that
it lets through costs a little time and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table
from .text import BLOCK_BYTES, TextBlock, byte_set, mix, text_blocks

# What parts a text into pieces, which phrases don't cross, and a piece into words.
PIECE_ENDS = byte_set(".,;:!?\n\x0b\x0c\r")
WORD_ENDS = PIECE_ENDS | byte_set(" \t")
# Windows that a task adds up before it passes them on, and the size of the pair bitmap: 16 MB.
HELD_WINDOWS = 1 << 20
BATCH_ROWS = 1 << 16
PAIR_BITS = 27
LONGEST = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[TextBlock, np.ndarray, list[str]]]:
    """Texts with the number of each one's language and the names of these; a long text comes in several parts.

    A part ends behind a piece, so no phrase is cut.
    """
    for part in text_blocks(batches, "text"):
        langs = pc.fill_null(part.column("lang"), "und").dictionary_encode()
        names, owner = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        texts = part.column("text")
        if len(texts) > 1 or not texts[0].is_valid:
            yield TextBlock(texts, fold_case=True), owner, names
            continue
        left = memoryview(texts[0].as_buffer())
        while len(left):
            end = len(left) if len(left) <= 2 * BLOCK_BYTES else _piece_end(left, BLOCK_BYTES)
            offsets = pa.py_buffer(np.array([0, end], np.int64))
            yield TextBlock(pa.LargeStringArray.from_buffers(1, offsets, pa.py_buffer(left[:end])), fold_case=True), owner, names
            left = left[end:]


def _piece_end(view: memoryview, limit: int) -> int:
    """Bytes up to the end of the last piece before ``limit``, else of the first one after it."""
    found = np.flatnonzero(PIECE_ENDS[np.frombuffer(view[:limit], np.uint8)])
    if len(found):
        return int(found[-1]) + 1
    for at in range(limit, len(view), limit):
        found = np.flatnonzero(PIECE_ENDS[np.frombuffer(view[at : at + limit], np.uint8)])
        if len(found):
            return at + int(found[0]) + 1
    return len(view)


def _words(block: TextBlock, owner: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word: an id that its language shares in, its first and last byte, and whether the next word is in its piece."""
    words = block.runs(~WORD_ENDS[block.data])
    salts = TextBlock(pa.array(names, pa.large_string()))
    salts = salts.hashes(salts.offsets[:-1], salts.offsets[1:])
    ids = mix(words.hash + salts[owner[words.doc]] * _STEP)
    joined = np.zeros(len(ids), bool)
    if len(ids):
        breaks = block.within(PIECE_ENDS[block.data], words.end[:-1], words.start[1:])
        joined[:-1] = (words.doc[1:] == words.doc[:-1]) & (breaks == 0)
    return ids, words.start, words.end, joined


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _STEP + second)


def _added_up(columns: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of one of each set of equal rows, and how many rows it stands for."""
    key = columns[0]
    for column in columns[1:]:
        key = _pair(key, column)
    order = np.argsort(key)
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    at = np.flatnonzero(new)
    if counts is None:
        return order[at], np.diff(np.append(at, len(key)))
    return order[at], np.add.reduceat(counts[order], at) if len(at) else counts


def _longs(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64(), mask=missing)


def _in_batches(columns: list[pa.Array], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns as batches of bounded size."""
    whole = pa.RecordBatch.from_arrays(columns, names)
    for at in range(0, whole.num_rows, BATCH_ROWS):
        yield whole.slice(at, BATCH_ROWS)


def word_and_pair_counts(docs: DataFrame) -> DataFrame:
    """Counts of words and of pairs of neighbouring words, added up within each task only.

    Columns w1, w2 (null for a single word), n, and for single words lang and word.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held = [], 0
        seen: list[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            first, second = (np.concatenate(c) for c in zip(*pairs))
            at, n = _added_up([first, second])
            none = pa.nulls(len(at), pa.string())
            yield from _in_batches([_longs(first[at]), _longs(second[at]), pa.array(n), none, none], ["w1", "w2", "n", "lang", "word"])
            ids, n = (np.concatenate([s[k] for s in seen]) for k in (0, 1))
            at, n = _added_up([ids], n)
            lang, word = (pa.concat_arrays([s[k] for s in seen]).take(pa.array(at)) for k in (2, 3))
            yield from _in_batches([_longs(ids[at]), pa.nulls(len(at), pa.int64()), pa.array(n), lang, word], ["w1", "w2", "n", "lang", "word"])

        for block, owner, names in _blocks(batches):
            ids, start, end, joined = _words(block, owner, names)
            if not len(ids):
                continue
            with_next = np.flatnonzero(joined)
            pairs.append((ids[with_next], ids[with_next + 1]))
            at, n = _added_up([ids])
            raw = block.data.tobytes()
            lang = pa.array(names, pa.string()).take(pa.array(owner[block.row_of(start[at])]))
            word = pa.array([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())], pa.binary()).cast(pa.string())
            seen.append((ids[at], n, lang, word))
            held += len(ids)
            if held >= HELD_WINDOWS:
                yield from flush()
                pairs, seen, held = [], [], 0
        if held:
            yield from flush()

    return docs.select("lang", "text").mapInArrow(run, "w1 bigint, w2 bigint, n bigint, lang string, word string")


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """One bit for each frequent pair, at a place set by its hash; at most 2**PAIR_BITS bits, however many pairs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("w1", "w2"))
            place = _pair(first, second) >> np.uint64(64 - PAIR_BITS)
            yield pa.RecordBatch.from_arrays([_longs(place >> np.uint64(6)), _longs(np.uint64(1) << (place & np.uint64(63)))], ["slot", "bits"])

    found = pairs.select("w1", "w2").mapInArrow(run, "slot bigint, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (PAIR_BITS - 6), np.uint64)
    bitmap[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def long_windows(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Windows of three to five words, w1 to w5 and n, that end before a rare pair; null where they are padded."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, kept, held = shared.value, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(c) for c in zip(*kept)]
            size = columns.pop()
            at, n = _added_up([*columns, size.astype(np.uint64)])
            words = [_longs(c[at], size[at] <= k) for k, c in enumerate(columns)]
            yield from _in_batches([*words, pa.array(n)], [*(f"w{k + 1}" for k in range(LONGEST)), "n"])

        for block, owner, names in _blocks(batches):
            ids, _, _, joined = _words(block, owner, names)
            place = _pair(ids[:-1], ids[1:]) >> np.uint64(64 - PAIR_BITS)
            goes_on = np.zeros(len(ids) + LONGEST, bool)
            goes_on[: len(place)] = joined[:-1] & ((bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)) > 0)
            size, whole = np.ones(len(ids), np.int8), np.ones(len(ids), bool)
            for k in range(LONGEST - 1):
                whole &= goes_on[k : k + len(ids)]
                size += whole
            at = np.flatnonzero(size > 2)
            ahead = np.concatenate([ids, np.zeros(LONGEST, np.uint64)])
            kept.append((*(np.where(size[at] > k, ahead[at + k], np.uint64(0)) for k in range(LONGEST)), size[at]))
            held += len(at)
            if held >= HELD_WINDOWS:
                yield from flush()
                kept, held = [], 0
        if held:
            yield from flush()

    return docs.select("lang", "text").mapInArrow(run, ", ".join(f"w{k + 1} bigint" for k in range(LONGEST)) + ", n bigint")


def phrase_counts(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All words (w1, lang, word, n), and the frequent phrases of one to five words (ids, n)."""
    spark = docs.sparkSession
    counts = word_and_pair_counts(docs).groupBy("w1", "w2", "lang", "word").agg(F.sum("n").alias("n"))
    # Rare words count towards their language's total, rare pairs towards nothing.
    counts = write_table(counts.where((F.col("n") >= min_count) | F.col("w2").isNull()), run_path(spark, "pair_counts"))
    words, pairs = counts.where("w2 is null").drop("w2"), counts.where("w2 is not null").select("w1", "w2", "n")
    windows = long_windows(docs, _pair_bitmap(pairs))
    prefixes = spark.sql(
        """SELECT w1, w2, w3, w4, w5, grouping_id() AS left_out, sum(n) AS n FROM {windows}
        GROUP BY ROLLUP ((w1, w2, w3), w4, w5) HAVING sum(n) >= {least}""",
        windows=windows,
        least=min_count,
    )
    # A prefix of k words is summed where exactly the columns behind it are left out; padded ones are none.
    whole = "left_out = 3 or left_out = 1 and w4 is not null or left_out = 0 and w5 is not null"
    ids = F.array_compact(F.array(*(f"w{k + 1}" for k in range(LONGEST))))
    longer = prefixes.where(whole).select(ids.alias("ids"), "n")
    frequent = words.where(F.col("n") >= min_count).select(F.array("w1").alias("ids"), "n").union(pairs.select(F.array("w1", "w2"), "n")).union(longer)
    return words, write_table(frequent, run_path(spark, "phrase_counts"))



def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language: lang, rank, phrase, a, l, r, n, score.

    With ``n`` words in the language, a phrase found ``a`` times and the two
    parts of a cut found ``l`` and ``r`` times, the cut scores the whole part of
    1000 a n / (l r).  A phrase has the score of its lowest cut, the first of
    equal ones.  Phrases count if found ``min_count`` times or more and not
    only inside one longer phrase.  Equal scores rank by a, then by phrase.

    Words end at white space, phrases also at ``.,;:!?`` and line ends; A to Z
    are lower-cased.  A null lang is ``und``.  Null and empty texts hold
    nothing, repeated rows count again, an empty table gives an empty result,
    and other columns are ignored.
    """
    words, phrases = phrase_counts(docs, min_count)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    long = phrases.where(F.size("ids") > 1).withColumnRenamed("n", "a")

    inner = F.explode(F.array(F.slice("ids", 1, F.size("ids") - 1), F.slice("ids", 2, F.size("ids") - 1)))
    covers = long.where(F.size("ids") > 2).select(inner.alias("ids"), F.col("a").alias("outer_a")).groupBy("ids").agg(F.max("outer_a").alias("outer_a"))
    own = long.join(covers, "ids", "left").where("outer_a is null or outer_a < a").drop("outer_a")

    cuts = own.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    left, right = (phrases.select(F.col("ids").alias(f"{side}_ids"), F.col("n").alias(side)) for side in "lr")
    cuts = cuts.join(left, F.slice("ids", F.lit(1), F.col("k")) == F.col("l_ids"))
    cuts = cuts.join(right, F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")) == F.col("r_ids"))
    known = words.where(F.col("n") >= min_count).select("w1", "lang", "word")
    cuts = cuts.join(known.select("w1", "lang"), F.col("ids")[0] == F.col("w1")).join(totals, "lang")
    # Up to 10**18 words the products stay within the 38 digits of a decimal.
    score = F.expr("(1000 * cast(a AS decimal(17,0)) * cast(n AS decimal(17,0))) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "ids", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "ids", "a", "n", "cut.score", "cut.l", "cut.r")

    # Only phrases that can still be among the first need their words.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place")
    spelled = near.select("*", F.posexplode("ids").alias("at", "w1")).join(known.select("w1", "word"), "w1")
    spelled = spelled.groupBy("lang", "ids", "a", "l", "r", "n", "score").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    ranked = spelled.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
