"""Removal of long repeated substrings, judged on bytes.

A suffix array would rank the text behind every byte.  This job ranks only
strings that can still matter, at growing lengths, and drops those that turn
out unique, as prefix doubling does; a string's rank is its hash.

1. Every string of ``length`` bytes is named by the lowest-hashed gram in it.
   Equal strings have the same gram at the same place, so a gram that is found
   once rules out all strings named by it.
2. Strings named by one gram are parted into cells of neighbouring starts.  The
   bytes that all strings of a cell share must recur too.  One string of each
   cell is ranked in full: between two recurring strings that touch, every
   byte is known to recur.
3. Where that leaves the edge of a repeat open, all strings of the cell are
   ranked in full, here and wherever else the cell's common bytes stand.

Each step is an aggregation over hashes.  No text is compared with another,
and documents only ever receive their own recurring hashes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table
from .text import TextBlock, mix, text_blocks

# Text in a bucket at most, as one task reads a whole bucket.
BUCKET_BYTES = 128 << 20

_PLACE = np.uint64((1 << 31) - 1)


class Cells(NamedTuple):
    """Neighbouring starts named by one gram.

    The gram's place, the first and last start, the row, the hashes of the gram
    and of the common bytes, and the start to rank in full (-1: none).
    """

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    gram: np.ndarray
    common: np.ndarray
    probe: np.ndarray


def find_cells(block: TextBlock, length: int, gram: int, width: int) -> Cells:
    """All cells of the texts of a block; texts shorter than ``length`` have none."""
    starts = len(block.data) - length + 1
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return Cells(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    hashes = block.gram_hashes(gram)
    lowest, size, span = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1, length - gram + 1
    while size < span:
        step = min(size, span - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    inside = np.zeros(len(block.data) + 1, np.int32)
    long = np.diff(block.offsets) >= length
    inside[block.offsets[:-1][long]] += 1
    inside[block.offsets[1:][long] - length + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside)[:starts] > 0)
    at = (lowest[start] & _PLACE).astype(np.int64)
    cell = (at - start) // width
    new = np.ones(len(start), bool)
    new[1:] = (at[1:] != at[:-1]) | (cell[1:] != cell[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    at, cell, first, last = at[first], cell[first], start[first], start[last]
    # The latest possible start of the cell to the end of its earliest string.
    begin, end = at - cell * width, at - (cell + 1) * width + 1 + length
    common = mix(block.hashes(begin, end) + hashes[at] + cell.astype(np.uint64))
    return Cells(at, first, last, block.row_of(first), hashes[at], common, np.where(last == begin, last, -1))


def _recurring(values: DataFrame) -> DataFrame:
    """For hashes with their number in each document: the ones found twice or more in all, as a list per document."""
    often = values.groupBy("value").agg(F.sum("n").alias("n")).where("n > 1").select("value")
    # A document has at most as many hashes as bytes.
    return values.join(often, "value").groupBy("of").agg(F.collect_set("value").alias("values"))


def _emit(texts: DataFrame, kinds: str, hashes: Callable[[TextBlock, pa.RecordBatch], tuple]) -> DataFrame:
    """One row for each distinct hash of a document, with its number and any further flags."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            row, value, *flags = hashes(TextBlock(part.column("text")), part)
            order = np.lexsort((value, row))
            row, value, flags = row[order], value[order], [f[order] for f in flags]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
            at = np.flatnonzero(new)
            counts = np.diff(np.append(at, len(row)))
            columns = [part.column("of").take(pa.array(row[at], pa.int64())), pa.array(value[at].view(np.int64)), pa.array(counts, pa.int64())]
            columns += [pa.array(np.maximum.reduceat(f, at) if len(at) else f[:0]) for f in flags]
            yield pa.RecordBatch.from_arrays(columns, ["of", "value", "n", "open"][: len(columns)])

    return texts.mapInArrow(run, "of bigint, value bigint, n bigint" + kinds)


def _listed(row: np.ndarray, value: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each row's value is in the row's own list."""
    known = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(int))
    salted = lambda v, r: mix(v ^ mix(r.astype(np.uint64) + np.uint64(1)))
    return np.isin(salted(value, row), salted(known, owner))


def _edges_open(cells: Cells, found: np.ndarray, recurs: np.ndarray, length: int) -> np.ndarray:
    """Cells whose common bytes recur and that don't lie between two recurring strings that touch."""
    true = cells.probe[found]
    if not len(true):
        return recurs
    before = np.searchsorted(true, cells.first, "right") - 1
    after = np.searchsorted(true, cells.last)
    covered = (before >= 0) & (after < len(true))
    a, b = true[np.maximum(before, 0)], true[np.minimum(after, len(true) - 1)]
    return recurs & ~(covered & (b - a <= length))


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 64, width: int = 42) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that starts anywhere else too.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 (of
    the remaining bytes) and text, which is what remains without characters
    that a cut has split.  Null texts count as empty, shorter texts lose nothing, every row counts as
    a document of its own, an empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    save = lambda df, name: write_table(df, run_path(spark, name))
    # Bucketed once, so that later steps bring their hashes to the texts without moving any text.
    table, size = f"bytes_{uuid.uuid4().hex}", docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("of"), "text").repartition(buckets, "of")
    keyed.write.bucketBy(buckets, "of").option("path", run_path(spark, "bytes_texts")).option("compression", "zstd").saveAsTable(table)
    every = spark.table(table)
    texts = every.select("of", "text").where(F.octet_length("text") >= length)
    cells_of = lambda block: find_cells(block, length, gram, width)
    window = lambda block, start: block.hashes(start, start + length)

    def grams(block: TextBlock, part: pa.RecordBatch) -> tuple:
        c = cells_of(block)
        once = np.unique(c.place, return_index=True)[1]
        return c.row[once], c.gram[once]

    def cells_and_probes(block: TextBlock, part: pa.RecordBatch) -> tuple:
        c = cells_of(block)
        live = _listed(c.row, c.gram, part.column("values"))
        probed = live & (c.probe >= 0)
        return np.concatenate([c.row[live], c.row[probed]]), np.concatenate([c.common[live], window(block, c.probe[probed])])

    def open_cells(block: TextBlock, part: pa.RecordBatch) -> tuple:
        c, found, recurs = judged(block, part.column("values"))
        return c.row[recurs], c.common[recurs], _edges_open(c, found, recurs, length)[recurs]

    def judged(block: TextBlock, lists: pa.Array) -> tuple[Cells, np.ndarray, np.ndarray]:
        c = cells_of(block)
        probed = c.probe >= 0
        found = np.zeros(len(c.row), bool)
        found[probed] = _listed(c.row[probed], window(block, c.probe[probed]), lists)
        return c, found, _listed(c.row, c.common, lists)

    def starts_of(c: Cells, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = (c.last - c.first + 1)[chosen]
        start = np.repeat(c.first[chosen], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(c.row[chosen], count), start

    def all_starts(block: TextBlock, part: pa.RecordBatch) -> tuple:
        c = cells_of(block)
        row, start = starts_of(c, _listed(c.row, c.common, part.column("wanted")))
        return row, window(block, start)

    emit = lambda df, name, hashes, kinds="": save(_emit(df, kinds, hashes), name)
    live = save(_recurring(emit(texts, "bytes_grams", grams)), "bytes_live")
    ranked = save(_recurring(emit(texts.join(live, "of"), "bytes_cells", cells_and_probes)), "bytes_ranked")
    cells = emit(texts.join(ranked, "of"), "bytes_open", open_cells, ", open boolean")
    wanted = cells.groupBy("value").agg(F.max("open").alias("open")).where("open").select("value")
    wanted = save(cells.join(wanted, "value").groupBy("of").agg(F.collect_set("value").alias("wanted")), "bytes_wanted")
    edges = _recurring(emit(texts.join(wanted, "of"), "bytes_edges", all_starts))
    known = ranked.join(edges.withColumnRenamed("values", "edges"), "of", "left").join(wanted, "of", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            block = TextBlock(part.column("text"))
            cover = np.zeros(len(block.data) + 1, np.int32)
            if part.column("values").null_count < part.num_rows:
                c, found, _ = judged(block, part.column("values"))
                row, start = starts_of(c, _listed(c.row, c.common, part.column("wanted")))
                true = np.union1d(c.probe[found], start[_listed(row, window(block, start), part.column("edges"))])
                np.add.at(cover, true, 1)
                np.add.at(cover, true + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            filled = block.offsets[:-1][np.diff(block.offsets) > 0]
            opens[filled] = gone[filled]
            kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
            digests, rest = [hashlib.sha256(k).hexdigest() for k in kept], [k.decode("utf-8", "ignore") for k in kept]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(block.offsets)), pa.array(block.per_row(gone)), pa.array(block.per_row(opens)), pa.array(digests, pa.string()), pa.array(rest, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = every.join(known, "of", "left").select("doc_id", "text", "values", "edges", "wanted")
    result = save(known.mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string"), "bytes_result")
    spark.sql(f"DROP TABLE {table}")
    return result
