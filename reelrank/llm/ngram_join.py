"""Similarity self-join of texts by the Jaccard similarity of their word n-grams.

Texts with the same n-grams are one class, and a representative stands for it.
MinHash bands bring similar representatives together.  All that are connected
by shared bands form a neighbourhood, in which every pair is then compared on
the full n-gram sets.  Large neighbourhoods are cut into tiles, and each pair
of tiles is a piece of work of its own, so no task grows with a group and no
list of pairs is ever written: tasks return counts and labels per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table
from .components import connected_components
from .text import TextBlock, mix, repeated, shingles, text_blocks

TILE_TEXTS = 512
TILE_WORDS = 1 << 20


def bands_for(similarity: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` MinHash values needed so that texts of this similarity share one with this probability."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def ngram_sets(texts: pa.Array, n: int) -> tuple[TextBlock, np.ndarray, np.ndarray]:
    """The distinct n-grams of every text: its row and the hash of each, in row order."""
    block = TextBlock(texts)
    at, value = shingles(block.words, n)
    doc = block.words.doc[at]
    _, later = repeated(doc, value)
    return block, doc[~later], value[~later]


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, two hashes of the n-gram set, its size, and the hash of every MinHash band."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            block, doc, value = ngram_sets(part.column("text"), n)
            filled, first, size = np.unique(doc, return_index=True, return_counts=True)
            keys = np.zeros((2, block.rows), np.uint64)
            band = np.zeros((len(filled), bands), np.uint64)
            if len(filled):
                keys[0, filled] = np.add.reduceat(value, first)
                keys[1, filled] = np.bitwise_xor.reduceat(mix(value), first)
                for k, seed in enumerate(seeds):
                    low = np.minimum.reduceat((value ^ seed) * np.uint64(0x9E3779B97F4A7C15), first)
                    band[:, k // rows] = mix(band[:, k // rows] + low + np.uint64(k // rows))
            sizes = np.zeros(block.rows, np.int64)
            sizes[filled] = size
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
            columns = [part.column("doc_id"), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), pa.array(sizes)]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(band.ravel().view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key_a", "key_b", "n_grams", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, key_a bigint, key_b bigint, n_grams bigint, bands array<bigint>")


def _linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of n-gram sets are similar enough."""
    size = np.array([len(s) for s in sets], float)
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), size.astype(int))
    shared = np.bincount(column) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, step = np.zeros((len(sets), len(sets)), np.float32), 4096
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        held = np.zeros((len(sets), step), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        common += held @ held.T
    # Compared without a division, so that the threshold itself is met exactly.
    links = common >= threshold * (size[:, None] + size[None] - common) - 1e-6
    np.fill_diagonal(links, False)
    return links


def compare_tiles(batches: Iterable[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links of every text within its pair of tiles, from rows sorted by neighbourhood and tiles.

    Returns for each text the number of documents it is linked to and the
    lowest id that its links in this pair of tiles lead to.
    """
    held: tuple | None = None
    ids, tiles, copies, sets = [], [], [], []

    def result() -> pa.RecordBatch:
        links, tile, name = _linked(sets, threshold), np.array(tiles), np.array(ids, np.int64)
        if held[1] != held[2]:
            links &= tile[:, None] != tile[None]
        label, before = name.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(links, label[None], np.iinfo(np.int64).max).min(1))
        return pa.RecordBatch.from_arrays([pa.array(name), pa.array(label), pa.array((links @ np.array(copies, np.int64)).astype(np.int64))], ["id", "label", "links"])

    for part in text_blocks(batches, "text"):
        _, doc, value = ngram_sets(part.column("text"), n)
        edges = np.searchsorted(doc, np.arange(part.num_rows + 1))
        columns = [part.column(c).to_pylist() for c in ("area", "tile_a", "tile_b", "id", "tile", "copies")]
        for k, (area, a, b, name, tile, count) in enumerate(zip(*columns)):
            if held != (area, a, b):
                if len(ids) > 1:
                    yield result()
                held = (area, a, b)
                ids, tiles, copies, sets = [], [], [], []
            if ids and ids[-1] == name:
                continue
            ids.append(name), tiles.append(tile), copies.append(count), sets.append(value[edges[k] : edges[k + 1]])
    if len(ids) > 1:
        yield result()


def similar_documents(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999, rows: int = 5) -> DataFrame:
    """Every document's class of similar texts: doc_id, class_id, n_links.

    ``class_id`` is the lowest doc_id that links lead to, and ``n_links`` the
    number of other documents at or above the threshold.  A text of fewer than
    n words is one n-gram; a null, empty or blank text is like no other.  Rows that
    repeat a doc_id count as one document, which keeps each of its rows.  An
    empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    save = lambda df, name: write_table(df, run_path(spark, name))
    signed = save(signatures(docs, n, bands_for(threshold, recall, rows), rows), "ngram_signatures")
    filled = signed.where("n_grams > 0 and doc_id is not null")
    classes = filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies"))
    classes = save(classes, "ngram_classes")
    speakers = classes.select("id", "copies").join(filled.select(F.col("doc_id").alias("id"), "n_grams", "bands").dropDuplicates(["id"]), "id")

    banded = speakers.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("high > low").select("band", "low")
    areas = save(connected_components(banded.join(shared, "band").select(F.col("id").alias("a"), F.col("low").alias("b"))), "ngram_areas")
    members = areas.join(speakers.select("id", "copies", "n_grams"), "id")
    size = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("n_grams") / TILE_WORDS)).cast("int").alias("tiles"))
    members = members.join(size.withColumnRenamed("component", "area"), F.col("component") == F.col("area")).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    members = save(members.select("id", "area", "copies", "tiles", "tile"), "ngram_members")

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(members, "id")
    work = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    work = work.select("id", "area", "copies", "tile", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"), "text")
    work = work.repartition("area", "tile_a", "tile_b").sortWithinPartitions("area", "tile_a", "tile_b", "id")
    found = save(work.mapInArrow(lambda batches: compare_tiles(batches, n, threshold), "id bigint, label bigint, links bigint"), "ngram_links")

    joined = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(joined, "id", "left")
    judged = classes.join(links, "id", "left").select(
        "key_a", "key_b", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    every = signed.select("doc_id", F.when(F.col("n_grams") > 0, F.col("key_a")).alias("key_a"), "key_b").join(judged, ["key_a", "key_b"], "left")
    return every.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def one_of_each_class(docs: DataFrame, **settings) -> DataFrame:
    """The documents with one left of each class of similar texts: the one with the lowest doc_id."""
    others = similar_documents(docs, **settings).where("doc_id <> class_id").select(F.col("doc_id").alias("other")).distinct()
    return docs.join(others, docs["doc_id"] == others["other"], "left_anti")
